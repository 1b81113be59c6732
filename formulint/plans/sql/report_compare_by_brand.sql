SELECT spelling AS brand_name, * EXCLUDE (grouped_by, spelling)
FROM catalog_comparisons
WHERE grouped_by = 'brand'
ORDER BY pct_restricted_a DESC, spelling
