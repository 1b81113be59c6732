SELECT
    product_id,
    price_usd,
    ln(1 + price_usd) AS log_price,
    price_usd / (restricted_ingredient_count + 1) AS price_per_restricted,
    restricted_ingredient_count::DOUBLE AS restricted_ingredient_count,
    cmr_count::DOUBLE AS cmr_count,
    has_restricted_ingredient::DOUBLE AS has_restricted_ingredient,
    has_cmr::DOUBLE AS has_cmr,
    restricted_ingredient_count / (restricted_ingredient_count + 10) AS risk_density,
    cmr_count / (restricted_ingredient_count + 1) AS cmr_ratio,
    t.code::DOUBLE AS product_type_encoded,
    b.code::DOUBLE AS brand_encoded,
    price_usd * restricted_ingredient_count AS price_x_restricted,
    price_usd * t.code AS price_x_type,
    rating
FROM modelling_products
JOIN encode_categories AS t ON t.feature = 'product_type' AND t.category = product_type
JOIN encode_categories AS b ON b.feature = 'brand' AND b.category = brand
