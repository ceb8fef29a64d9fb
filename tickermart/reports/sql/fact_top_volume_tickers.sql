WITH totals AS (
    SELECT year_week[1:6] AS year_month, name, sum(try_cast(volume AS BIGINT))::BIGINT AS total_volume
    FROM weekly_fact
    WHERE regexp_full_match(volume, '[0-9]{1,15}')
    GROUP BY ALL
)
SELECT year_month, (row_number() OVER (PARTITION BY year_month ORDER BY total_volume DESC, name))::INT AS place,
       name, total_volume, total_volume / sum(total_volume) OVER (PARTITION BY year_month) AS share
FROM totals
QUALIFY place <= 10 AND total_volume > 0
