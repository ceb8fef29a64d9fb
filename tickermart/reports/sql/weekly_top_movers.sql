WITH weeks AS (
    SELECT name, date_trunc('week', date)::DATE AS week_start, arg_max(close, date) AS close FROM ($daily_bars) GROUP BY ALL
), moves AS (
    SELECT w.name, w.week_start, w.close / p.close - 1 AS week_return
    FROM weeks w JOIN weeks p ON p.name = w.name AND p.week_start = w.week_start - 7
)
SELECT week_start, CASE WHEN week_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       (row_number() OVER (PARTITION BY week_start, week_return > 0 ORDER BY abs(week_return) DESC, name))::INT AS place,
       name, week_return
FROM moves
WHERE week_return <> 0
QUALIFY place <= 10
