SELECT brand_name, count(*) AS row_count, count(DISTINCT product_id) AS product_count
FROM prepare_catalog_a
WHERE brand_name IS NOT NULL
GROUP BY brand_name
ORDER BY row_count DESC, brand_name
LIMIT 10
