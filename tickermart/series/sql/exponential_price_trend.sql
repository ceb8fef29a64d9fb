WITH RECURSIVE daily AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY date) AS bar_no FROM ($daily_bars)
), trend AS (
    SELECT name, date, bar_no, close AS ema_12, close AS ema_26, 0::DOUBLE AS signal FROM daily WHERE bar_no = 1
    UNION ALL
    SELECT d.name, d.date, d.bar_no, t.ema_12 + 2 / 13 * (d.close - t.ema_12) AS fast,
           t.ema_26 + 2 / 27 * (d.close - t.ema_26) AS slow, t.signal + 2 / 10 * (fast - slow - t.signal)
    FROM trend t JOIN daily d ON d.name = t.name AND d.bar_no = t.bar_no + 1
)
SELECT name, date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM trend
