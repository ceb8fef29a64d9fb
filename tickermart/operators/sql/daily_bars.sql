SELECT * FROM (
    SELECT name, date, volume, close,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low
    FROM staging_bars
    WHERE name IS NOT NULL AND date IS NOT NULL AND volume >= 0 AND isfinite(close) AND close > 0
)
QUALIFY row_number() OVER (
    PARTITION BY name, date
    ORDER BY volume DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
) = 1
