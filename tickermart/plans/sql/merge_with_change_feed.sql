WITH batch AS (SELECT $nan_as_null FROM ($last_received)),
stored AS (SELECT $nan_as_null FROM staging_bars)
SELECT b.date, b.volume, b.name,
       CASE WHEN count(s.name) = 0 THEN 'insert'
            WHEN bool_and([s.open, s.high, s.low, s.close] IS NOT DISTINCT FROM [b.open, b.high, b.low, b.close])
            THEN 'unchanged' ELSE 'update' END AS action,
       count(s.name) AS stored_rows, b.open, b.high, b.low, b.close, max(s.close) AS old_close
FROM batch b LEFT JOIN stored s USING (date, volume, name)
GROUP BY b.date, b.volume, b.name, b.open, b.high, b.low, b.close
