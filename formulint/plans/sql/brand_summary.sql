SELECT
    brand_name,
    count(*) AS total_products,
    sum(has_restricted_ingredient)::BIGINT AS restricted_count,
    sum(has_cmr)::BIGINT AS cmr_count
FROM screen_catalog_a
WHERE brand_name IS NOT NULL
GROUP BY brand_name
ORDER BY restricted_count DESC, brand_name
LIMIT 10
