WITH daily AS (SELECT *, max(close) OVER (PARTITION BY name ORDER BY date) AS peak FROM ($daily_bars)),
troughs AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY name ORDER BY 1 - close / peak DESC, date) = 1)
SELECT name, 1 - close / peak AS max_drawdown,
       (SELECT min(date) FROM daily d WHERE d.name = t.name AND t.close < t.peak AND d.close = t.peak) AS peak_date,
       CASE WHEN close < peak THEN date END AS trough_date,
       (SELECT min(date) FROM daily d
        WHERE d.name = t.name AND t.close < t.peak AND d.date > t.date AND d.close >= t.peak) AS recovery_date
FROM troughs t
