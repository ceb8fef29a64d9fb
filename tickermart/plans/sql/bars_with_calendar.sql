SELECT * EXCLUDE (created_at), year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS week,
       $week_key AS year_week
FROM staging_bars
WHERE date >= DATE '2013-01-01'
