SELECT
    ingredient,
    max(cmr IS NOT NULL)::INT AS is_cmr,
    count(*) OVER () AS restricted_total,
    (sum(max(cmr IS NOT NULL)::INT) OVER ())::BIGINT AS cmr_total
FROM build_watchlist
GROUP BY ingredient
