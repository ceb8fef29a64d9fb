WITH batch AS (
    SELECT date, open, high, low, close, volume, name FROM bar_batches
    WHERE date IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, name ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT * FROM staging_bars ANTI JOIN batch USING (date, name)
UNION ALL
SELECT *, TIMESTAMP '2024-02-01' FROM batch SEMI JOIN staging_bars USING (date, name)
UNION ALL
SELECT *, NULL FROM batch ANTI JOIN staging_bars USING (date, name)
