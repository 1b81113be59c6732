SELECT
    'a' AS catalog, nullif(product_id, '') AS product_id, nullif(brand_name, '') AS brand,
    nullif(product_name, '') AS product_name, product_type, price_usd AS price, rating, reviews,
    loves_count, restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr,
    restricted_pct, cmr_pct
FROM screen_catalog_a
UNION ALL
SELECT
    'b', NULL, nullif(brand, ''), nullif(product_name, ''), nullif(product_type, ''), price, rating, NULL,
    NULL, restricted_ingredient_count, cmr_count, has_restricted_ingredient, has_cmr,
    restricted_pct, cmr_pct
FROM screen_catalog_b
