SELECT
    product_id, product_name, brand_name, product_type, price_usd, rating,
    restricted_ingredient_count, cmr_count
FROM rated_products
WHERE has_cmr = 1 AND price_usd > 50
ORDER BY cmr_count DESC, price_usd DESC, product_id
