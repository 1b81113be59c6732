SELECT
    grouped_by, a.spelling,
    a.total AS total_a, a.pct_restricted AS pct_restricted_a, a.price_avg AS price_avg_a,
    b.total AS total_b, b.pct_restricted AS pct_restricted_b, b.price_avg AS price_avg_b
FROM loose_group_figures AS a JOIN loose_group_figures AS b USING (grouped_by, group_key)
WHERE a.catalog = 'a' AND b.catalog = 'b'
