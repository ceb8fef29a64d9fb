WITH checked AS (
    SELECT * EXCLUDE (created_at),
           CASE WHEN isfinite(open) THEN open END AS o, CASE WHEN isfinite(high) THEN high END AS h,
           CASE WHEN isfinite(low) THEN low END AS l, CASE WHEN isfinite(close) THEN close END AS c
    FROM staging_bars
)
SELECT * EXCLUDE (o, h, l, c) FROM (
    SELECT 'null_key' AS rule, * FROM checked WHERE NOT $has_key
    UNION ALL SELECT 'missing_price', * FROM checked WHERE list_count([o, h, l, c]) < 4
    UNION ALL SELECT 'non_positive_price', * FROM checked WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
    UNION ALL SELECT 'low_above_high', * FROM checked WHERE l > h
    UNION ALL SELECT 'outside_range', * FROM checked WHERE o < l OR c < l OR o > h OR c > h
    UNION ALL SELECT 'negative_volume', * FROM checked WHERE volume < 0
    UNION ALL SELECT 'weekend', * FROM checked WHERE isodow(date) > 5
)
