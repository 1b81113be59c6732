SELECT
    a.product_id, b.brand, b.product_name,
    a.restricted_ingredient_count AS restricted_count_a, a.cmr_count AS cmr_count_a,
    b.restricted_ingredient_count AS restricted_count_b, b.cmr_count AS cmr_count_b,
    a.has_restricted_ingredient = b.has_restricted_ingredient AND a.has_cmr = b.has_cmr AS flags_agree
FROM folded_products_a AS a JOIN folded_products_b AS b USING (brand_key, name_key)
