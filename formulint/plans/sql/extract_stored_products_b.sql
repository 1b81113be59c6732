SELECT
    brand, product_name, product_type, price, rating,
    has_restricted_ingredient, has_cmr, restricted_ingredient_count, cmr_count
FROM folded_products_b
ORDER BY brand_key COLLATE en, name_key COLLATE en, brand, product_name
