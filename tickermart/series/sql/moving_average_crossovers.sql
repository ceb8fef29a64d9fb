WITH means AS (
    SELECT name, date, avg(close) OVER (w ROWS 19 PRECEDING) AS mean_20, avg(close) OVER (w ROWS 49 PRECEDING) AS mean_50
    FROM ($daily_bars)
    WINDOW w AS (PARTITION BY name ORDER BY date)
    QUALIFY row_number() OVER w >= 50
)
SELECT name, date, CASE WHEN mean_20 > mean_50 THEN 'up' ELSE 'down' END AS direction, mean_20, mean_50
FROM means
WHERE abs(mean_20 - mean_50) > 1e-9 * mean_50
QUALIFY (mean_20 > mean_50) <> lag(mean_20 > mean_50) OVER (PARTITION BY name ORDER BY date)
