WITH decoded AS (
    SELECT
        *,
        array_to_string([
            CASE
                WHEN run[1] <> '\' THEN run
                WHEN run[2] IN ('x', 'u', 'U') THEN chr(('0x' || run[3:])::INT)
                WHEN run[2] IN ('\', '''', '"') THEN run[2]
                WHEN strpos('abtnvfr', run[2]) > 0 THEN chr(6 + strpos('abtnvfr', run[2])::INT)
                ELSE run
            END
            FOR run IN regexp_extract_all(
                array_to_string([string[2:-2] FOR string IN strings], ','),
                '[^\\]+|\\(?:x..|u.{4}|U.{8}|.)'
            )
        ], '') AS text
    FROM checked_rows_a
    WHERE primary_kept AND secondary_kept AND is_list AND len(strings) > 0
),
pieces AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1)::INT AS item_no, unnest(parts) AS piece
    FROM (SELECT * EXCLUDE (ingredients, strings, text), string_split(text, ',') AS parts FROM decoded)
)
SELECT
    row_id,
    item_no,
    product_id,
    product_name,
    brand_name,
    primary_category AS product_type,
    upper(replace(piece, 'ß', 'SS'))
        .regexp_replace('\(.*?\)', '', 'g')
        .regexp_replace('[^A-Z\s\v\x1c-\x1f\x85\pZ]', '', 'g')
        .regexp_replace('[^A-Z]+', ' ', 'g')
        .trim() AS ingredient,
    if(isnan(price_usd), NULL, price_usd) AS price_usd,
    if(isnan(rating), NULL, rating) AS rating,
    if(isnan(reviews), NULL, reviews) AS reviews,
    loves_count
FROM pieces
