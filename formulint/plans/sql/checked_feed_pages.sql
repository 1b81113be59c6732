-- Each distinct page, with its products if it is a good one.
WITH pages AS (
    SELECT DISTINCT feed_id, page_no, fetch_status, fetched_at, try_cast(body AS JSON) AS document
    FROM feed_pages
)
SELECT
    * EXCLUDE (document),
    CASE
        WHEN fetch_status = 'ok' AND list_distinct(json_type(document, '$.products[*]')) = ['OBJECT']
        THEN json_extract(document, '$.products[*]')
    END AS products
FROM pages
