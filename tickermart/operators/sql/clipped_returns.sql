SELECT *, greatest(-0.1::DOUBLE, least(0.1::DOUBLE, ln(close / previous_close))) AS r
FROM (SELECT *, lag(close) OVER (PARTITION BY name ORDER BY date) AS previous_close FROM ($daily_bars))
WHERE previous_close IS NOT NULL
