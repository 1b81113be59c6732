-- Rounded figures of each catalog by brand, by type and by broad type, ignoring case and accents.
WITH memberships AS (
    SELECT
        'a' AS catalog, unnest(['brand', 'type', 'broad type']) AS grouped_by,
        unnest([brand_key, type_key, type_key]) AS group_key,
        unnest([brand_name, product_type, product_type]) AS spelling,
        price_usd AS price, has_restricted_ingredient, has_cmr
    FROM folded_products_a
    UNION ALL
    SELECT
        'b', unnest(['brand', 'type', 'broad type']),
        unnest([
            brand_key,
            type_key,
            if(type_key IN ('moisturizer', 'cleanser', 'treatment', 'eye cream', 'face mask', 'sun protect'),
                'skincare', type_key)
        ]),
        NULL, price, has_restricted_ingredient, has_cmr
    FROM folded_products_b
),
sums AS (
    SELECT
        catalog, grouped_by, group_key,
        min(spelling) AS spelling,
        count(*) AS total,
        sum(has_restricted_ingredient)::BIGINT AS restricted,
        sum(has_cmr)::BIGINT AS cmr,
        sum((price * 1e6)::HUGEINT) AS micros,
        nullif(count(price), 0) * 10000 AS per_cent,
        2 * (micros % per_cent) = per_cent AND (micros // per_cent) % 2 = 0 AS half_above_even
    FROM memberships
    GROUP BY catalog, grouped_by, group_key
)
SELECT
    catalog, grouped_by, group_key, spelling, total, restricted, cmr,
    (2000 * restricted + total) // (2 * total) / 10 AS pct_restricted,
    ((2 * micros + per_cent) // (2 * per_cent) - (catalog = 'a' AND half_above_even)::INT) / 100 AS price_avg
FROM sums
