SELECT * FROM screen_catalog_a WHERE rating IS NOT NULL
