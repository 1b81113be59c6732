SELECT
    product_type,
    count(*) AS total_products,
    sum(has_restricted_ingredient)::BIGINT AS restricted_count,
    sum(has_cmr)::BIGINT AS cmr_count,
    100 * sum(has_restricted_ingredient) / count(*) AS restricted_pct,
    100 * sum(has_cmr) / count(*) AS cmr_pct
FROM screen_catalog_a
GROUP BY product_type
ORDER BY 5 DESC, product_type
