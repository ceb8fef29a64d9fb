SELECT $week_key AS year_week, name, $mean_prices, count(*) AS n_rows, count(DISTINCT date) AS n_days
FROM staging_bars
WHERE date >= DATE '2013-01-01' AND name IS NOT NULL
GROUP BY ALL
