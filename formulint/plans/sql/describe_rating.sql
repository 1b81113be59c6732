SELECT
    count(*) AS product_count,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    stddev_samp(rating) AS std_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    quantile_cont(rating, 0.25) AS q1,
    quantile_cont(rating, 0.75) AS q3,
    q3 - q1 AS iqr,
    CASE WHEN count(*) >= 3 THEN if(min_rating = max_rating, 0, skewness(rating)) END AS skewness
FROM rated_products
