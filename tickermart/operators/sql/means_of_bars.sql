-- The fact's rows for `bars`.
SELECT $week_key AS year_week, name, volume::VARCHAR AS volume, $mean_prices
FROM bars
WHERE date >= DATE '2013-01-01' AND $has_key
GROUP BY ALL
