WITH products AS (
    SELECT 'a' AS catalog, restricted_ingredient_count AS restricted, cmr_count AS cmr FROM screen_catalog_a
    UNION ALL
    SELECT 'b', restricted_ingredient_count, cmr_count FROM screen_catalog_b
)
SELECT
    catalog,
    count(restricted) AS total_products,
    count(*) FILTER (restricted > 0) AS restricted_products,
    count(*) FILTER (cmr > 0) AS cmr_products,
    100 * restricted_products / nullif(total_products, 0) AS restricted_pct,
    100 * cmr_products / nullif(total_products, 0) AS cmr_pct,
    avg(restricted) AS avg_restricted_ingredients
FROM (VALUES ('a'), ('b')) AS catalogs (catalog) LEFT JOIN products USING (catalog)
GROUP BY catalog
