-- Different texts are one edit apart if they share a head and a tail with at most one character
-- between the two.
WITH spellings AS (
    SELECT catalog, ingredient, count(*) AS occurrence_count
    FROM flag_ingredients
    WHERE restricted_ingredient = 0 AND ingredient <> ''
    GROUP BY catalog, ingredient
),
texts AS (SELECT ingredient FROM spellings UNION SELECT ingredient FROM watchlist_keys WHERE ingredient <> ''),
patterns AS (
    SELECT ingredient, left(ingredient, place) AS head,
        unnest([substr(ingredient, place + 1), substr(ingredient, place + 2)]) AS tail
    FROM (SELECT ingredient, unnest(range(length(ingredient) + 1)) AS place FROM texts)
)
SELECT DISTINCT catalog, s.ingredient, w.ingredient AS watchlist_name, is_cmr, occurrence_count
FROM spellings AS s
JOIN patterns AS p ON p.ingredient = s.ingredient
JOIN patterns AS q USING (head, tail)
JOIN watchlist_keys AS w ON w.ingredient = q.ingredient
