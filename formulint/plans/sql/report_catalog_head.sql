SELECT product_id, product_name, brand_name, product_type, price_usd, rating
FROM folded_products_a
ORDER BY brand_key COLLATE en NULLS FIRST, name_key COLLATE en NULLS FIRST, product_id
LIMIT 100
