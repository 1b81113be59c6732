WITH RECURSIVE mentions AS (
    SELECT row_id, ingredient, is_cmr
    FROM (
        SELECT row_id, unnest(coalesce(
            string_split_regex(regexp_replace(glossary_name, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[/;]'),
            string_split(chemical_name, ';')
        )) AS synonym
        FROM watchlist_raw
    ) JOIN watchlist_keys ON ingredient = upper(
        regexp_replace(replace(synonym, 'ß', 'SS'), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
    )
    WHERE ingredient <> ''
),
reachable (ingredient, other) AS (
    SELECT ingredient, ingredient FROM mentions
    UNION
    SELECT r.ingredient, b.ingredient
    FROM reachable AS r JOIN mentions AS a ON a.ingredient = r.other JOIN mentions AS b USING (row_id)
),
named AS (SELECT ingredient, min(other) AS substance FROM reachable GROUP BY ingredient),
exposed AS (
    SELECT substance, count(DISTINCT product_id) AS product_count
    FROM named LEFT JOIN prepare_catalog_a USING (ingredient)
    GROUP BY substance
)
SELECT
    substance, count(DISTINCT ingredient) AS name_count, count(DISTINCT row_id) AS entry_count,
    max(is_cmr) AS is_cmr, product_count
FROM mentions JOIN named USING (ingredient) JOIN exposed USING (substance)
GROUP BY substance, product_count
