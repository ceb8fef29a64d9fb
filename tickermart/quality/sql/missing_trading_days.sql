WITH present AS (SELECT DISTINCT name, date FROM staging_bars WHERE name IS NOT NULL AND isodow(date) <= 5),
steps AS (SELECT name, date AS day, lead(date) OVER (PARTITION BY name ORDER BY date) AS next_day FROM present)
SELECT name, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days
FROM steps JOIN (SELECT DISTINCT date FROM present) ON date > day AND date < next_day
GROUP BY name, day
