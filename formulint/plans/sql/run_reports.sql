SELECT 'report_catalog_head' AS report, count(*) AS row_count, 6 AS column_count FROM report_catalog_head
UNION ALL SELECT 'report_most_restricted', count(*), 8 FROM report_most_restricted
UNION ALL SELECT 'report_high_risk', count(*), 8 FROM report_high_risk
UNION ALL SELECT 'report_risk_by_type', count(*), 9 FROM report_risk_by_type
UNION ALL SELECT 'report_top_brands', count(*), 5 FROM report_top_brands
UNION ALL SELECT 'report_compare_by_brand', count(*), 7 FROM report_compare_by_brand
UNION ALL SELECT 'report_above_average', count(*), 6 FROM report_above_average
UNION ALL SELECT 'report_cmr_by_price', count(*), 7 FROM report_cmr_by_price
