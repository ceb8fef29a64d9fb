WITH loads AS (SELECT batch_no, max(received_at) AS known_at FROM bar_batches GROUP BY ALL)
SELECT l.batch_no, name, known_at, date, close, volume
FROM loads l JOIN bar_batches b ON b.received_at <= l.known_at
WHERE name IS NOT NULL AND date IS NOT NULL AND isfinite(close)
QUALIFY row_number() OVER (PARTITION BY l.batch_no, name ORDER BY date DESC, received_at DESC, row_id DESC) = 1
