WITH RECURSIVE rounds AS (
    SELECT name, 0 AS n_rounds, list(r) AS kept, count(*) AS n_returns
    FROM (SELECT name, ln(close / previous_close) AS r FROM ($clipped_returns))
    GROUP BY name
    HAVING count(*) >= 20
    UNION ALL
    SELECT name, n_rounds + 1, remaining, n_returns
    FROM (
        SELECT *, [r FOR r IN kept IF abs(r - mean) <= 4 * std + 1e-12] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM rounds)
    )
    WHERE len(remaining) < len(kept)
)
SELECT name, n_rounds, len(kept) AS n_kept, n_returns - len(kept) AS n_removed,
       list_avg(kept) AS mean_return, list_stddev_samp(kept) AS std_return
FROM rounds
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY name)
