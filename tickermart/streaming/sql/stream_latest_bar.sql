SELECT name, date, open, high, low, close, volume, received_at, count(*) OVER (PARTITION BY name) AS n_rows
FROM bar_batches
WHERE name IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY date DESC, received_at DESC, row_id DESC) = 1
