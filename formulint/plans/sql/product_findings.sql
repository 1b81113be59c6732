WITH evidence AS (
    SELECT
        ingredient,
        string_agg(DISTINCT cmr, ' | ' ORDER BY cmr) AS cmr_notes,
        string_agg(DISTINCT product_type, ' | ' ORDER BY product_type) AS permitted_uses
    FROM build_watchlist
    GROUP BY ingredient
)
SELECT
    product_id, ingredient, count(*) AS occurrence_count, (cmr_notes IS NOT NULL)::INT AS is_cmr,
    cmr_notes, permitted_uses
FROM prepare_catalog_a JOIN evidence USING (ingredient)
WHERE product_id IS NOT NULL
GROUP BY product_id, ingredient, cmr_notes, permitted_uses
