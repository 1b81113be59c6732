SELECT 'watchlist_clean' AS output_name, count(*) AS row_count,
    NULL::BIGINT AS restricted_products, NULL::BIGINT AS cmr_products
FROM build_watchlist
UNION ALL
SELECT 'catalog_a_clean', count(*), NULL, NULL FROM prepare_catalog_a
UNION ALL
SELECT 'catalog_b_clean', count(*), NULL, NULL FROM prepare_catalog_b
UNION ALL
SELECT unnest(['dashboard_', 'products_']) || catalog, total_products, restricted_products, cmr_products
FROM risk_prevalence
