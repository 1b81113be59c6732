WITH pieces AS (
    SELECT
        feed_id, page_no, product_no,
        upper(replace(unnest(regexp_extract_all(
            ingredients_text, '[^,\s\v\x1c-\x1f\x85\pZ](?:[^,]*[^,\s\v\x1c-\x1f\x85\pZ])?'
        )), 'ß', 'SS')).regexp_replace('\.$', '') AS ingredient
    FROM flatten_feed_pages
    WHERE ingredients_text NOT LIKE 'Visit%'
)
SELECT
    feed_id, page_no, product_no, barcode,
    count(ingredient) AS ingredient_count,
    count(is_cmr) AS restricted_ingredient_count,
    count(*) FILTER (is_cmr = 1) AS cmr_count,
    CASE
        WHEN ingredient_count = 0 THEN 'no_list'
        WHEN cmr_count > 0 THEN 'cmr'
        WHEN restricted_ingredient_count > 0 THEN 'restricted'
        ELSE 'clear'
    END AS verdict
FROM flatten_feed_pages
LEFT JOIN (SELECT * FROM pieces WHERE ingredient NOT LIKE 'VISIT%') USING (feed_id, page_no, product_no)
LEFT JOIN watchlist_keys USING (ingredient)
GROUP BY feed_id, page_no, product_no, barcode
