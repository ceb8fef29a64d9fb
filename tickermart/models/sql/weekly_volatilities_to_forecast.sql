SELECT *, lag(actual) OVER w AS baseline
FROM (SELECT name, date_trunc('week', date)::DATE AS week_start, avg(abs(r)) AS actual FROM ($clipped_returns) GROUP BY ALL)
WINDOW w AS (PARTITION BY name ORDER BY week_start)
QUALIFY row_number() OVER w > 4 AND week_start >= DATE '2015-10-05'
