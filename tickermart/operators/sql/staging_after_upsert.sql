-- Staging after an upsert of `batch`, in which no stored key repeats.
SELECT s.* FROM staging_bars s ANTI JOIN batch b USING (date, volume, name)
UNION ALL
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.name, TIMESTAMP '2024-02-01'
FROM staging_bars s JOIN batch b USING (date, volume, name)
UNION ALL
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.name, NULL
FROM batch b ANTI JOIN staging_bars s USING (date, volume, name)
