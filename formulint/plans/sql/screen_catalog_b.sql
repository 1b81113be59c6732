SELECT
    brand,
    product_name,
    arg_min(product_type, row_id) AS product_type,
    arg_min(price, row_id) AS price,
    avg(rating) AS rating,
    sum(restricted_ingredient)::BIGINT AS restricted_ingredient_count,
    sum(cmr)::BIGINT AS cmr_count,
    max(restricted_ingredient) AS has_restricted_ingredient,
    max(cmr) AS has_cmr,
    100 * sum(restricted_ingredient) / nullif(max(sum(restricted_ingredient)) OVER (), 0) AS restricted_pct,
    100 * sum(cmr) / nullif(max(sum(cmr)) OVER (), 0) AS cmr_pct
FROM flagged_items_b
WHERE brand IS NOT NULL AND product_name IS NOT NULL
GROUP BY brand, product_name
