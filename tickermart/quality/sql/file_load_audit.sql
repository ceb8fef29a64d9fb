WITH fates AS (
    SELECT file, date,
           CASE WHEN damaged THEN 'damaged'
                WHEN NOT $has_key THEN 'null_key'
                WHEN EXISTS (SELECT 1 FROM staging_bars s WHERE s.date = b.date AND s.volume = b.volume AND s.name = b.name)
                THEN 'matched' ELSE 'new' END AS fate
    FROM ($arriving_bars) b
)
SELECT file, count(fate) AS n_lines,
       count(*) FILTER (fate = 'damaged') AS n_damaged, count(*) FILTER (fate = 'null_key') AS n_null_key,
       count(*) FILTER (fate = 'matched') AS n_matched, count(*) FILTER (fate = 'new') AS n_new,
       min(date) FILTER (fate IN ('matched', 'new')) AS first_date,
       max(date) FILTER (fate IN ('matched', 'new')) AS last_date
FROM arriving_files LEFT JOIN fates USING (file)
WHERE contains(file[2:], 'csv')
GROUP BY file
