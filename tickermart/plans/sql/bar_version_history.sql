WITH starts AS (
    SELECT * FROM (SELECT $nan_as_null FROM bar_batches WHERE name IS NOT NULL AND date IS NOT NULL)
    WINDOW w AS (PARTITION BY name, date ORDER BY received_at, row_id)
    QUALIFY lag([open, high, low, close]) OVER w IS DISTINCT FROM [open, high, low, close]
            OR lag(volume) OVER w IS DISTINCT FROM volume
)
SELECT name, date, (row_number() OVER v)::INT AS version_no, open, high, low, close, volume,
       received_at AS valid_from, lead(received_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY name, date ORDER BY received_at, row_id)
