SELECT product_type, count(*) AS product_count, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
FROM rated_products
GROUP BY product_type
ORDER BY mean_rating DESC, product_type
