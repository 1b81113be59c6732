SELECT items.*, (is_cmr IS NOT NULL)::INT AS restricted_ingredient, coalesce(is_cmr, 0) AS cmr
FROM prepare_catalog_a AS items LEFT JOIN watchlist_keys USING (ingredient)
