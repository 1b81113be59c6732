WITH uses AS (
    SELECT 'product_type' AS feature, product_type AS category, product_id FROM modelling_products
    UNION ALL SELECT 'brand', brand, product_id FROM modelling_products
    UNION ALL SELECT 'brand', 'Other', NULL
)
SELECT
    feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
    count(product_id) AS product_count
FROM uses
GROUP BY feature, category
