-- Every ordered pair of counting tickers with a cosine of at least 0.9, a ticker and itself included.
WITH unit AS (
    SELECT name, date, r / sqrt(sum(r * r) OVER ticker) AS r
    FROM ($clipped_returns)
    WINDOW ticker AS (PARTITION BY name)
    QUALIFY count(*) OVER ticker >= 60 AND bool_or(close <> previous_close) OVER ticker
)
SELECT a.name AS name_a, b.name AS name_b, sum(a.r * b.r) AS similarity
FROM unit a JOIN unit b USING (date)
GROUP BY ALL
HAVING similarity >= 0.9
