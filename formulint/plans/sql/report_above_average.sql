SELECT product_id, product_name, brand_name, product_type, restricted_ingredient_count, cmr_count
FROM screen_catalog_a
QUALIFY restricted_ingredient_count > avg(restricted_ingredient_count) OVER ()
ORDER BY restricted_ingredient_count DESC, product_id
LIMIT 30
