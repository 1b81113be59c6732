-- By brute force: every request is tried against every product.
SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id
        ORDER BY brand_key COLLATE en NULLS FIRST, name_key COLLATE en NULLS FIRST, p.product_id
    ) - coalesce(page_offset, 0))::INT AS place,
    p.product_id, product_name, brand_name, product_type, price_usd, rating,
    restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr
FROM api_requests JOIN folded_products_a AS p
    ON (coalesce(type_filter, '') = '' OR type_key = strip_accents(lower(type_filter)))
    AND (coalesce(brand_filter, '') = '' OR contains(brand_key, strip_accents(lower(brand_filter))))
WHERE endpoint = 'a_products' AND coalesce(page_offset, 0) >= 0
QUALIFY place BETWEEN 1 AND coalesce(page_limit, 50)
