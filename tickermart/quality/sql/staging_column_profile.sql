WITH cells AS (
    SELECT year(date)::INT AS year,
           unnest(['date', 'open', 'high', 'low', 'close', 'volume', 'name', 'created_at']) AS column_name,
           unnest([date::VARCHAR, open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR,
                   volume::VARCHAR, name, created_at::VARCHAR]) AS text,
           unnest([NULL, open, high, low, close, volume, NULL, NULL]) AS number
    FROM staging_bars
)
SELECT year, column_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan,
       count(DISTINCT CASE WHEN isnan(number) THEN NULL WHEN number = 0 THEN '0' ELSE text END) AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
