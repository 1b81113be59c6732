WITH alone AS (
    SELECT
        feed_id, page_no, products,
        CASE
            WHEN page_no NOT BETWEEN 1 AND 3 THEN 'outside_limit'
            WHEN fetch_status IN ('timeout', 'http_error') THEN 'skipped'
            WHEN products IS NOT NULL THEN 'used'
            ELSE 'stop'
        END AS kind
    FROM checked_feed_pages
)
SELECT
    feed_id,
    page_no,
    if(
        kind <> 'outside_limit' AND page_no > min(page_no) FILTER (kind = 'stop') OVER (PARTITION BY feed_id),
        'after_stop', kind
    ) AS outcome,
    if(outcome = 'used', len(products), 0)::INT AS product_count
FROM alone
