WITH cells AS (
    SELECT * FROM (SELECT f.*, split FROM rating_features AS f JOIN split_products USING (product_id))
        UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (product_id, split, rating))))
),
scaling AS (
    SELECT feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM cells WHERE split = 'train' GROUP BY feature
),
scaled AS (
    SELECT product_id, split, rating, feature, (x - centre) / scale AS z
    FROM cells LEFT JOIN scaling USING (feature)
)
SELECT * EXCLUDE (rating), rating
FROM scaled PIVOT (first(z) FOR feature IN (
    'price_usd', 'log_price', 'price_per_restricted', 'restricted_ingredient_count', 'cmr_count',
    'has_restricted_ingredient', 'has_cmr', 'risk_density', 'cmr_ratio', 'product_type_encoded',
    'brand_encoded', 'price_x_restricted', 'price_x_type'
))
