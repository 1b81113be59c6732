SELECT
    has_restricted_ingredient,
    count(product_id) AS product_count,
    avg(price_usd) AS mean_price_usd,
    avg(rating) AS mean_rating,
    avg(reviews) AS mean_reviews,
    avg(loves_count) AS mean_loves_count
FROM (VALUES (0), (1)) AS segments (has_restricted_ingredient)
LEFT JOIN screen_catalog_a USING (has_restricted_ingredient)
GROUP BY has_restricted_ingredient
