-- Products with their texts folded, for comparison without regard to case and accents.
SELECT
    *,
    strip_accents(lower(product_id)) AS id_key,
    strip_accents(lower(brand_name)) AS brand_key,
    strip_accents(lower(product_name)) AS name_key,
    strip_accents(lower(product_type)) AS type_key
FROM screen_catalog_a
