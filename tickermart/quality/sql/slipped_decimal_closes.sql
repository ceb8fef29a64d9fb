WITH outside AS MATERIALIZED (
    SELECT * EXCLUDE (created_at) FROM staging_bars
    WHERE isfinite(close) AND isfinite(high) AND close > 0 AND low > 0 AND low <= high AND (close < low OR close > high)
)
SELECT *, round(log10(sqrt(low * high) / close))::INT AS places, round(close * pow(10, places), 8) AS repaired_close
FROM outside
WHERE repaired_close BETWEEN low AND high
