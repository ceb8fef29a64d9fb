SELECT * FROM weekly_fact WHERE NOT regexp_matches(year_week, '^(2012(0[7-9]|1[0-2])|20130[1-6])')
UNION ALL
SELECT $week_key AS year_week, name, volume::VARCHAR, $mean_prices, NULL
FROM staging_bars
WHERE date BETWEEN DATE '2012-07-01' AND DATE '2013-06-30' AND $has_key
GROUP BY ALL
