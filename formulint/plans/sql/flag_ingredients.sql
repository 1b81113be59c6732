SELECT 'a' AS catalog, row_id, item_no, ingredient, restricted_ingredient, cmr FROM flagged_items_a
UNION ALL
SELECT 'b', row_id, item_no, ingredient, restricted_ingredient, cmr FROM flagged_items_b
