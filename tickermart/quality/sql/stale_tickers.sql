WITH present AS (SELECT name, date FROM staging_bars WHERE name IS NOT NULL AND isodow(date) <= 5)
SELECT name, last_date, count(*) AS n_days
FROM (SELECT name, max(date) AS last_date FROM present GROUP BY name)
JOIN (SELECT DISTINCT date FROM present) ON date > last_date
GROUP BY ALL
HAVING count(*) >= 5
