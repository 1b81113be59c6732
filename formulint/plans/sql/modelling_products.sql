-- The products that models can use, with all but the 50 largest brands pooled.
WITH usable AS (SELECT * FROM screen_catalog_a WHERE isfinite(rating) AND isfinite(price_usd) AND price_usd >= 0),
largest AS (
    SELECT brand_name FROM usable WHERE brand_name IS NOT NULL
    GROUP BY brand_name ORDER BY count(*) DESC, brand_name LIMIT 50
)
SELECT *, if(brand_name IN (SELECT brand_name FROM largest), brand_name, 'Other') AS brand FROM usable
