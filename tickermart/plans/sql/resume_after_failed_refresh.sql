SELECT table_name, name, count(*) AS n_rows,
       count(*) FILTER (created_at = TIMESTAMP '2024-02-01') AS n_stamped,
       sum(close) FILTER (isfinite(close)) AS close_sum
FROM (
    SELECT 'staging' AS table_name, name, close, created_at FROM ($load_folder_to_staging)
    UNION ALL
    SELECT 'fact', name, media_close, created_at FROM ($load_folder_and_refresh_fact)
)
GROUP BY ALL
