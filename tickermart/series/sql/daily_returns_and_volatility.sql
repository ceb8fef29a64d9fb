SELECT name, date, close, ratio - 1 AS simple_return, ln(ratio) AS log_return,
       CASE WHEN count(ratio) OVER w = 20 THEN stddev_samp(ln(ratio)) OVER w * sqrt(252) END AS volatility
FROM (SELECT *, close / lag(close) OVER (PARTITION BY name ORDER BY date) AS ratio FROM ($daily_bars))
WINDOW w AS (PARTITION BY name ORDER BY date ROWS 19 PRECEDING)
