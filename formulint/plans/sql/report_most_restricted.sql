SELECT
    product_id, product_name, brand_name, product_type, price_usd, rating,
    restricted_ingredient_count, cmr_count
FROM screen_catalog_a
WHERE has_restricted_ingredient = 1
ORDER BY restricted_ingredient_count DESC, product_id
LIMIT 50
