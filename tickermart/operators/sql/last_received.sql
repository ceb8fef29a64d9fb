SELECT * FROM bar_batches
WHERE $has_key
QUALIFY row_number() OVER (PARTITION BY date, volume, name ORDER BY received_at DESC, row_id DESC) = 1
