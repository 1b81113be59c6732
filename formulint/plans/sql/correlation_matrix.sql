WITH measures AS (
    SELECT [
        'price_usd', 'restricted_ingredient_count', 'cmr_count', 'has_restricted_ingredient', 'has_cmr', 'rating'
    ] AS names
),
square AS (SELECT column_a, unnest(names) AS column_b FROM (SELECT unnest(names) AS column_a, names FROM measures)),
cells AS (
    SELECT product_id, name, x
    FROM rated_products UNPIVOT (x FOR name IN (
        price_usd, restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr, rating
    ))
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, nullif(corr(a.x, b.x), 'NaN') AS r
    FROM cells AS a JOIN cells AS b USING (product_id)
    GROUP BY a.name, b.name
),
places AS (
    SELECT column_a, column_b, (row_number() OVER (ORDER BY round(r, 12) DESC, column_a))::INT AS rating_place
    FROM pairs
    WHERE column_b = 'rating' AND column_a <> 'rating' AND r IS NOT NULL
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, r, rating_place
FROM square LEFT JOIN pairs USING (column_a, column_b) LEFT JOIN places USING (column_a, column_b)
