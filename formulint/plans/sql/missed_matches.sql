SELECT
    watchlist_name, cleaned_name, is_cmr,
    count(*) AS occurrence_count, count(DISTINCT product_id) AS product_count
FROM cleaned_watchlist_names JOIN flagged_items_a ON ingredient = cleaned_name
WHERE cleaned_name <> '' AND restricted_ingredient = 0 AND product_id IS NOT NULL
GROUP BY watchlist_name, cleaned_name, is_cmr
