SELECT name, date, ln(1 + volume::DOUBLE) AS actual, lag(ln(1 + volume::DOUBLE)) OVER w AS baseline
FROM ($daily_bars)
WINDOW w AS (PARTITION BY name ORDER BY date)
QUALIFY row_number() OVER w > 20 AND date >= DATE '2015-10-01'
