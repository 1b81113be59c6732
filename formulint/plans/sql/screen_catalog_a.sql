SELECT
    product_id,
    arg_min(product_name, row_id) AS product_name,
    arg_min(brand_name, row_id) AS brand_name,
    arg_min(product_type, row_id) AS product_type,
    arg_min(price_usd, row_id) AS price_usd,
    avg(rating) AS rating,
    coalesce(sum(reviews), 0) AS reviews,
    arg_min(loves_count, row_id) AS loves_count,
    sum(restricted_ingredient)::BIGINT AS restricted_ingredient_count,
    sum(cmr)::BIGINT AS cmr_count,
    max(restricted_ingredient) AS has_restricted_ingredient,
    max(cmr) AS has_cmr,
    100 * sum(restricted_ingredient) / nullif(max(sum(restricted_ingredient)) OVER (), 0) AS restricted_pct,
    100 * sum(cmr) / nullif(max(sum(cmr)) OVER (), 0) AS cmr_pct
FROM flagged_items_a
WHERE product_id IS NOT NULL
GROUP BY product_id
