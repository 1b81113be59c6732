-- Each restricted name beside the form that catalog A's cleaning gives it.
SELECT
    ingredient AS watchlist_name,
    regexp_replace(ingredient, '\(.*?\)', '', 'g')
        .regexp_replace('[^A-Z\s\v\x1c-\x1f\x85\pZ]', '', 'g')
        .regexp_replace('[^A-Z]+', ' ', 'g')
        .trim() AS cleaned_name,
    is_cmr
FROM watchlist_keys
