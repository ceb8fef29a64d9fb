SELECT name, n_rows, first_value(name) OVER w AS usual_name, first_value(n_rows) OVER w AS usual_rows
FROM (SELECT name, count(*) AS n_rows FROM staging_bars WHERE name IS NOT NULL GROUP BY name)
WINDOW w AS (PARTITION BY upper(trim(name, ' ')) ORDER BY n_rows DESC, name)
QUALIFY name <> usual_name
