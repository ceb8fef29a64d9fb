count(*) AS n_rows, count(DISTINCT name) AS n_tickers,
coalesce(sum(try_cast(volume AS BIGINT)) FILTER (regexp_full_match(volume, '[0-9]{1,15}')), 0)::BIGINT AS total_volume,
avg(media_open) FILTER (isfinite(media_open)) AS avg_open, avg(media_close) FILTER (isfinite(media_close)) AS avg_close,
avg(media_high) FILTER (isfinite(media_high)) AS avg_high, avg(media_low) FILTER (isfinite(media_low)) AS avg_low
