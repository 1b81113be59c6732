SELECT 'price_distribution' AS chart, count(*) AS point_count, coalesce(sum(row_count), 0)::BIGINT AS total
FROM price_histogram
UNION ALL
SELECT 'top_brands', count(*), coalesce(sum(row_count), 0)::BIGINT FROM top_brands_by_rows
UNION ALL
SELECT 'restricted_by_type', count(*), coalesce(sum(restricted_count), 0)::BIGINT FROM type_summary
UNION ALL
SELECT 'price_vs_rating', count(DISTINCT (price_usd, rating)), count(*)
FROM prepare_catalog_a
WHERE price_usd IS NOT NULL AND rating IS NOT NULL
