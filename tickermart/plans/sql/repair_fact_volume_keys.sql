SELECT * EXCLUDE (faulty)
FROM (
    SELECT * REPLACE (CASE WHEN faulty THEN volume[:-3] ELSE volume END AS volume)
    FROM (SELECT *, regexp_full_match(volume, '-?[0-9]+\.0') AS faulty FROM weekly_fact)
)
QUALIFY row_number() OVER (PARTITION BY year_week, name, volume ORDER BY faulty) = 1
