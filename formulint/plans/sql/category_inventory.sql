SELECT
    primary_category, secondary_category, count(*) AS listing_count,
    bool_and(primary_kept AND secondary_kept) AS in_scope
FROM checked_rows_a
GROUP BY primary_category, secondary_category
