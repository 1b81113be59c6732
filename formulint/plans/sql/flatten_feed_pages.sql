SELECT
    feed_id,
    page_no,
    product_no,
    coalesce(product ->> 'product_name', '') AS product_name,
    coalesce(product ->> 'brands', '') AS brand,
    coalesce(product ->> 'ingredients_text', '') AS ingredients_text,
    coalesce(product ->> 'categories', '') AS categories,
    coalesce(product ->> 'countries', '') AS country,
    coalesce(product ->> 'code', '') AS barcode,
    'product_feed' AS source
FROM (
    SELECT feed_id, page_no, generate_subscripts(products, 1)::INT AS product_no, unnest(products) AS product
    FROM checked_feed_pages
)
