SELECT brand, product_name, product_type, price, rating, restricted_ingredient_count, cmr_count
FROM screen_catalog_b
WHERE has_cmr = 1
ORDER BY price DESC NULLS LAST, brand, product_name
