WITH extremes AS (
    SELECT name, date, close, max(close) OVER w AS highest, min(close) OVER w AS lowest
    FROM ($daily_bars)
    WINDOW w AS (PARTITION BY name ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY date - min(date) OVER (PARTITION BY name) >= 364
)
SELECT name, date, 'high' AS side, close, highest AS previous_extreme FROM extremes WHERE close > highest
UNION ALL
SELECT name, date, 'low', close, lowest FROM extremes WHERE close < lowest
