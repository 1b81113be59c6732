-- By brute force: every request is tried against every product.
SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY brand_key COLLATE en, name_key COLLATE en, brand, product_name
    ) - coalesce(page_offset, 0))::INT AS place,
    brand, product_name, product_type, price, rating,
    restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr
FROM api_requests JOIN folded_products_b
    ON (coalesce(type_filter, '') = '' OR type_key = strip_accents(lower(type_filter)))
    AND (coalesce(brand_filter, '') = '' OR contains(brand_key, strip_accents(lower(brand_filter))))
WHERE endpoint = 'b_products' AND coalesce(page_offset, 0) >= 0
QUALIFY place BETWEEN 1 AND coalesce(page_limit, 50)
