-- Each exact ratio is rounded once, halves up, by integer division.
WITH sums AS (
    SELECT
        product_type,
        count(*) AS n,
        sum(restricted_ingredient_count) AS restricted_items,
        sum(cmr_count) AS cmr_items,
        sum(has_restricted_ingredient)::BIGINT AS restricted,
        sum(has_cmr)::BIGINT AS cmr,
        max(restricted_ingredient_count) AS largest
    FROM screen_catalog_a
    GROUP BY product_type
)
SELECT
    product_type,
    n AS total_products,
    (200 * restricted_items + n) // (2 * n) / 100 AS avg_restricted_ingredients,
    (200 * cmr_items + n) // (2 * n) / 100 AS avg_cmr,
    restricted AS nb_restricted_products,
    cmr AS nb_cmr_products,
    (2000 * restricted + n) // (2 * n) / 10 AS pct_restricted,
    (2000 * cmr + n) // (2 * n) / 10 AS pct_cmr,
    largest AS max_restricted_ingredients
FROM sums
WHERE n > 10
ORDER BY pct_restricted DESC, product_type
