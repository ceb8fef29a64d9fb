-- Each step of the recursion holds all of staging after one more load.
WITH RECURSIVE loads AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_no) AS step,
           max(received_at) OVER (PARTITION BY batch_no) AS closed_at,
           count(*) OVER (PARTITION BY batch_no, date, volume, name) AS copies
    FROM bar_batches
), states AS (
    -- A placeholder row keeps the recursion going while staging is empty.
    (SELECT 0::BIGINT AS step, true AS is_bar, * FROM staging_bars UNION ALL BY NAME SELECT 0 AS step, false AS is_bar)
    UNION ALL (
        WITH stored AS (SELECT * FROM states WHERE step < (SELECT max(step) FROM loads)),
        offered AS (SELECT * FROM loads WHERE step = (SELECT max(step) + 1 FROM stored)),
        batch AS (
            SELECT * FROM offered
            WHERE NOT EXISTS (SELECT 1 FROM offered o SEMI JOIN stored s USING (date, volume, name) WHERE copies > 1)
        )
        SELECT s.* REPLACE (s.step + 1 AS step) FROM stored s ANTI JOIN batch b USING (date, volume, name)
        UNION ALL
        SELECT b.step, true, b.date, b.open, b.high, b.low, b.close, b.volume, b.name,
               CASE WHEN s.is_bar THEN b.closed_at END
        FROM batch b LEFT JOIN stored s USING (date, volume, name)
    )
)
SELECT * EXCLUDE (step, is_bar) FROM states WHERE is_bar AND step = (SELECT max(step) FROM states)
