avg(open) FILTER (NOT isnan(open)) AS media_open,
avg(close) FILTER (NOT isnan(close)) AS media_close,
avg(high) FILTER (NOT isnan(high)) AS media_high,
avg(low) FILTER (NOT isnan(low)) AS media_low
