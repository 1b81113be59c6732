WITH held AS (SELECT product_id, ingredient, count(*) OVER (PARTITION BY ingredient) AS n FROM product_findings)
SELECT
    a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS pair_count,
    a.n AS count_a, b.n AS count_b,
    count(*) * (SELECT count(*) FROM screen_catalog_a) / (a.n * b.n) AS lift
FROM held AS a JOIN held AS b ON a.product_id = b.product_id AND a.ingredient < b.ingredient
GROUP BY a.ingredient, b.ingredient, a.n, b.n
