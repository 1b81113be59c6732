SELECT
    barcode, count(*) OVER (PARTITION BY barcode) AS sighting_count, feed_id, page_no,
    product_name, brand, ingredients_text, categories, country
FROM flatten_feed_pages JOIN checked_feed_pages USING (feed_id, page_no)
WHERE barcode <> ''
QUALIFY row_number() OVER (
    PARTITION BY barcode ORDER BY fetched_at DESC, feed_id DESC, page_no DESC, product_no DESC
) = 1
