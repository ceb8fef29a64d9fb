SELECT $week_key AS year_week, name, count(*) AS n_bars, $mean_prices
FROM ($last_received)
WHERE date >= DATE '2013-01-01'
GROUP BY ALL
