SELECT year, name, (sum(n_rows) OVER (PARTITION BY year))::BIGINT AS year_rows, n_rows
FROM (
    SELECT year(date)::INT AS year, name, count(*) AS n_rows
    FROM staging_bars
    WHERE name IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
QUALIFY n_rows * 100 >= year_rows
