SELECT
    request_id, p.product_id IS NOT NULL AS found, p.product_id, product_name, brand_name, product_type,
    price_usd, rating, restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr
FROM api_requests AS r LEFT JOIN folded_products_a AS p ON strip_accents(lower(r.product_id)) = id_key
WHERE endpoint = 'a_product'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.product_id) = 1
