SELECT name, year_week, avg(media_close) AS avg_close, lag(year_week) OVER w AS prev_year_week,
       avg(media_close) / lag(avg(media_close)) OVER w - 1 AS change
FROM ($fact_in_time)
WHERE isfinite(media_close) AND media_close > 0
GROUP BY name, year_week, week_order
WINDOW w AS (PARTITION BY name ORDER BY week_order)
