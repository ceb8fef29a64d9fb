SELECT name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, close, volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY date)
              - row_number() OVER (PARTITION BY name, close, volume ORDER BY date) AS run
    FROM ($daily_bars)
)
GROUP BY name, close, volume, run
HAVING count(*) >= 3
