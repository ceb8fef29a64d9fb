WITH rows AS (
    SELECT *, CASE WHEN regexp_full_match(volume, '[0-9]{1,15}') THEN length(volume::BIGINT::VARCHAR) END AS digits
    FROM ($fact_in_time)
)
SELECT panel, label, sort_key, $fact_totals,
       arg_min(year_week, week_order) AS first_week, arg_max(year_week, week_order) AS last_week
FROM (
    SELECT 'headline' AS panel, 'all' AS label, 0::BIGINT AS sort_key, * FROM rows
    UNION ALL SELECT 'by_month', year_week[1:6], week_order // 1000, * FROM rows
    UNION ALL SELECT 'by_week', year_week, week_order, * FROM rows
    UNION ALL SELECT 'by_ticker', name, 0, * FROM rows
    UNION ALL SELECT 'by_volume_band', 'below 1' || repeat('0', digits), digits, * FROM rows WHERE digits IS NOT NULL
    UNION ALL SELECT 'by_volume_band', 'unreadable', 99, * FROM rows WHERE digits IS NULL
)
GROUP BY panel, label, sort_key
