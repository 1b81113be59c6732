WITH split AS (
    SELECT
        *,
        regexp_extract_all(ingredients, '[^,\s\v\x1c-\x1f\x85\pZ](?:[^,]*[^,\s\v\x1c-\x1f\x85\pZ])?') AS found,
        if(len(found) > 0, found, [NULL]) AS parts,
        regexp_replace(type_label, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS label
    FROM catalog_b_raw
    WHERE ingredients IS NULL OR ingredients NOT LIKE 'Visit%'
),
pieces AS (
    SELECT
        row_id,
        generate_subscripts(parts, 1)::INT AS item_no,
        brand,
        product_name,
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(label, '\pL+|\PL+')], ''
        ) AS product_type,
        regexp_replace(upper(replace(unnest(parts), 'ß', 'SS')), '\.$', '') AS ingredient,
        price,
        if(isnan(rank_score), NULL, rank_score) AS rating
    FROM split
)
SELECT * FROM pieces WHERE ingredient IS NULL OR ingredient NOT LIKE 'VISIT%'
