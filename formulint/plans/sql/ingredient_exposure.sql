SELECT
    'a' AS catalog, ingredient, cmr AS is_cmr, count(*) AS occurrence_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT p.brand_name) AS brand_count,
    100 * product_count / (SELECT count(*) FROM screen_catalog_a) AS product_pct
FROM flagged_items_a JOIN screen_catalog_a AS p USING (product_id)
WHERE restricted_ingredient = 1
GROUP BY ingredient, cmr
UNION ALL
SELECT
    'b', ingredient, cmr, count(*), count(DISTINCT (brand, product_name)) AS product_count,
    count(DISTINCT brand), 100 * product_count / (SELECT count(*) FROM screen_catalog_b)
FROM flagged_items_b JOIN screen_catalog_b USING (brand, product_name)
WHERE restricted_ingredient = 1
GROUP BY ingredient, cmr
