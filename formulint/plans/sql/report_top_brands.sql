SELECT
    spelling AS brand_name, total AS total_products, restricted AS nb_restricted_products,
    cmr AS nb_cmr_products, price_avg AS avg_price
FROM loose_group_figures
WHERE catalog = 'a' AND grouped_by = 'brand' AND restricted > 0
ORDER BY restricted DESC, total DESC, spelling NULLS FIRST
LIMIT 10
