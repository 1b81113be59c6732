WITH ratings AS (SELECT unnest([product_type, 'All']) AS product_type, rating FROM rated_products),
boxes AS (
    SELECT
        product_type, quantile_cont(rating, 0.25) AS q1, median(rating) AS median_rating,
        quantile_cont(rating, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM ratings
    GROUP BY product_type
),
placed AS (
    SELECT *, rating BETWEEN q1 - reach AND q3 + reach AS inside FROM ratings JOIN boxes USING (product_type)
)
SELECT
    product_type, count(*) AS product_count, q1, median_rating, q3,
    least(min(rating) FILTER (inside), q1) AS whisker_low,
    greatest(max(rating) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY product_type, q1, median_rating, q3
