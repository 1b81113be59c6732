SELECT
    product_id, product_name, brand_name, product_type, price_usd, rating,
    has_restricted_ingredient, has_cmr, restricted_ingredient_count, cmr_count
FROM folded_products_a
WHERE product_name IS NOT NULL
ORDER BY id_key COLLATE en, product_id
