-- One row per restricted name and permitted use; the earliest entry supplies the note.
WITH entries AS (
    SELECT
        row_id,
        coalesce(
            string_split_regex(regexp_replace(glossary_name, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[/;]'),
            string_split(chemical_name, ';')
        ) AS synonyms,
        replace(replace(replace(nullif(cmr, 'nan'), 'equael', 'equal'), '()', ''), '\n', ' ') AS note,
        string_split_regex(
            regexp_replace(nullif(permitted_uses, 'nan'), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'),
            ';|\([\pL\pN_]\)'
        ) AS clauses
    FROM watchlist_raw
),
synonyms AS (
    SELECT
        row_id,
        upper(regexp_replace(unnest(synonyms), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'))
            .replace('ẞ', 'SS') AS ingredient,
        trim(regexp_replace(note, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS cmr
    FROM entries
),
uses AS (
    SELECT
        row_id,
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(clause, '\pL+|\PL+')], ''
        ) AS product_type
    FROM (SELECT row_id, trim(unnest(clauses)) AS clause FROM entries)
    WHERE clause <> ''
)
SELECT ingredient, first(cmr ORDER BY row_id) AS cmr, product_type
FROM synonyms LEFT JOIN uses USING (row_id)
WHERE ingredient <> 'MOVED OR DELETED'
GROUP BY ingredient, product_type
