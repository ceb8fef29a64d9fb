WITH stored AS (SELECT $nan_as_null FROM staging_bars),
incoming AS (SELECT $nan_as_null FROM bar_batches WHERE $has_key)
SELECT b.row_id, CASE WHEN bool_or(s.volume = b.volume) THEN 'new_close' ELSE 'new_volume' END AS kind,
       b.name, b.date, b.volume, b.close, max(s.close) FILTER (s.volume = b.volume) AS stored_close
FROM incoming b JOIN stored s USING (date, name)
GROUP BY b.row_id, b.name, b.date, b.volume, b.close
HAVING count(*) FILTER (s.volume = b.volume AND s.close IS NOT DISTINCT FROM b.close) = 0
