WITH ratings AS (SELECT rating AS x FROM rated_products),
extent AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, (max(x) + pad - low) / 30 AS width
    FROM ratings HAVING count(*) > 0
),
bins AS (
    SELECT n::INT AS bin_no, low + (n - 1) * width AS lower_edge, low + n * width AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS n FROM extent)
)
SELECT bin_no, lower_edge, upper_edge, count(x) AS product_count
FROM bins LEFT JOIN ratings ON x >= lower_edge - 1e-9 AND x < if(bin_no = 30, 'inf'::DOUBLE, upper_edge - 1e-9)
GROUP BY bin_no, lower_edge, upper_edge
ORDER BY bin_no
