SELECT batch_no, date, volume, name, count(*) AS n_rows, count(DISTINCT [open, high, low, close]) AS n_price_sets,
       (SELECT count(*) FROM staging_bars s WHERE s.date = b.date AND s.volume = b.volume AND s.name = b.name) AS stored_rows,
       EXISTS (
           SELECT 1 FROM bar_batches e
           WHERE e.date = b.date AND e.volume = b.volume AND e.name = b.name AND e.batch_no < b.batch_no
       ) AS in_earlier_batch
FROM (SELECT $nan_as_null FROM bar_batches WHERE $has_key) b
GROUP BY batch_no, date, volume, name
HAVING count(*) > 1
