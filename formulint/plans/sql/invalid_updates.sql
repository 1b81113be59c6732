SELECT DISTINCT
    update_id,
    product_id,
    change_kind,
    CASE
        WHEN product_id IS NULL THEN 'no_product_id'
        WHEN changed_at IS NULL THEN 'no_change_time'
        WHEN coalesce(change_kind, '') NOT IN ('upsert', 'delete') THEN 'unknown_kind'
    END AS reason
FROM catalog_a_updates
WHERE reason IS NOT NULL
