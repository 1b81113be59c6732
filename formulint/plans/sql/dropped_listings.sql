SELECT
    'a' AS catalog,
    row_id,
    CASE
        WHEN ingredients IS NULL THEN 'no_ingredients'
        WHEN NOT primary_kept THEN 'primary_category'
        WHEN NOT secondary_kept THEN 'secondary_category'
        WHEN NOT is_list THEN 'bad_list'
        WHEN len(strings) = 0 THEN 'empty_list'
        ELSE 'no_key'
    END AS reason
FROM checked_rows_a
WHERE product_id IS NULL OR row_id NOT IN (SELECT row_id FROM prepare_catalog_a)
UNION ALL
SELECT 'b', row_id, if(row_id IN (SELECT row_id FROM prepare_catalog_b), 'no_key', 'placeholder')
FROM catalog_b_raw
WHERE brand IS NULL OR product_name IS NULL OR row_id NOT IN (SELECT row_id FROM prepare_catalog_b)
