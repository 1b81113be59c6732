WITH alike AS (
    SELECT cleaned_name AS ingredient, max(is_cmr) AS is_cmr
    FROM cleaned_watchlist_names WHERE cleaned_name <> '' GROUP BY cleaned_name
),
recounted AS (
    SELECT product_id, count(is_cmr) AS restricted, count(*) FILTER (is_cmr = 1) AS cmr
    FROM prepare_catalog_a LEFT JOIN alike USING (ingredient)
    GROUP BY product_id
)
SELECT
    product_id, brand_name AS brand, product_name,
    restricted_ingredient_count AS old_restricted_count, restricted AS new_restricted_count,
    cmr_count AS old_cmr_count, cmr AS new_cmr_count,
    if(cmr_count > 0, 'cmr', if(restricted_ingredient_count > 0, 'restricted', 'clear')) AS old_verdict,
    if(cmr > 0, 'cmr', if(restricted > 0, 'restricted', 'clear')) AS new_verdict
FROM screen_catalog_a JOIN recounted USING (product_id)
WHERE restricted <> restricted_ingredient_count OR cmr <> cmr_count
