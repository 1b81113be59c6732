SELECT
    count(*) AS product_count,
    nullif(regr_slope(rating, price_usd), 'NaN') AS slope,
    nullif(regr_intercept(rating, price_usd), 'NaN') AS intercept,
    nullif(corr(rating, price_usd), 'NaN') AS r
FROM rated_products
WHERE price_usd IS NOT NULL
