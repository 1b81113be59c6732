SELECT spelling AS product_type, * EXCLUDE (grouped_by, spelling)
FROM catalog_comparisons
WHERE grouped_by = 'broad type'
ORDER BY pct_restricted_a DESC, spelling
