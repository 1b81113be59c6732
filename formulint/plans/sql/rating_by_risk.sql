SELECT risk_column, risk_value, count(*) AS product_count, avg(rating) AS mean_rating
FROM rated_products
    UNPIVOT (risk_value FOR risk_column IN (has_restricted_ingredient, has_cmr, restricted_ingredient_count))
GROUP BY risk_column, risk_value
