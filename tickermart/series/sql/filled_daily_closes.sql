WITH daily AS ($daily_bars),
spans AS (SELECT name, min(date) AS first_day, max(date) AS last_day FROM daily GROUP BY name),
grid AS (
    SELECT name, date FROM spans JOIN (SELECT DISTINCT date FROM daily WHERE isodow(date) <= 5) ON date BETWEEN first_day AND last_day
)
SELECT g.name, g.date, d.close, d.date AS source_date, d.date <> g.date AS filled
FROM grid g ASOF JOIN daily d ON g.name = d.name AND g.date >= d.date
