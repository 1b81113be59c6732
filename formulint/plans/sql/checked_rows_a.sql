-- Raw catalog A rows with the outcome of each test that decides whether they are screened.
SELECT
    *,
    coalesce(primary_category IN (
        'Fragrance', 'Bath & Body', 'Hair', 'Makeup', 'Skincare', 'Men', 'Mini Size', 'Gifts'
    ), false) AS primary_kept,
    coalesce(secondary_category NOT IN (
        'Brushes & Applicators', 'Candles & Home Scents', 'Beauty Supplements', 'Tools'
    ), true) AS secondary_kept,
    regexp_full_match(
        regexp_replace(ingredients, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"$$, '""', 'g'),
        '\s*\[\s*(""\s*,\s*)*(""\s*)?\]\s*'
    ) AS is_list,
    regexp_extract_all(ingredients, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"$$) AS strings
FROM catalog_a_raw
