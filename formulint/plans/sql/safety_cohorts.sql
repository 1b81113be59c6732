SELECT 'unrestricted' AS cohort, count(*) AS product_count, avg(rating) AS mean_rating
FROM rated_products WHERE has_restricted_ingredient = 0
UNION ALL
SELECT 'restricted', count(*), avg(rating) FROM rated_products WHERE has_restricted_ingredient = 1
UNION ALL
SELECT 'cmr', count(*), avg(rating) FROM rated_products WHERE has_cmr = 1
