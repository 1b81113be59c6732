WITH items AS (SELECT row_id, price_usd AS x FROM prepare_catalog_a WHERE isfinite(price_usd)),
extent AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, (max(x) + pad - low) / 50 AS width
    FROM items HAVING count(*) > 0
),
bins AS (
    SELECT n::INT AS bin_no, low + (n - 1) * width AS lower_edge, low + n * width AS upper_edge
    FROM (SELECT *, unnest(range(1, 51)) AS n FROM extent)
)
SELECT bin_no, lower_edge, upper_edge, count(x) AS row_count, count(DISTINCT row_id) AS listing_count
FROM bins LEFT JOIN items ON x >= lower_edge - 1e-9 AND x < if(bin_no = 50, 'inf'::DOUBLE, upper_edge - 1e-9)
GROUP BY bin_no, lower_edge, upper_edge
ORDER BY bin_no
