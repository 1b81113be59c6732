SELECT band_no, band, count(*) AS product_count, avg(rating) AS mean_rating
FROM rated_products JOIN (
    VALUES (1, 'Budget', 0, 20), (2, 'Mid-Range', 20, 40), (3, 'Premium', 40, 60),
        (4, 'Luxury', 60, 100), (5, 'Ultra-Luxury', 100, 1000)
) AS bands (band_no, band, low, high) ON price_usd > low AND price_usd <= high
GROUP BY band_no, band
ORDER BY band_no
