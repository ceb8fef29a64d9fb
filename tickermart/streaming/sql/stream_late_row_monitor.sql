SELECT received_at::DATE AS received_day, count(*) AS n_rows,
       count(*) FILTER (NOT $has_key) AS n_null_key,
       count(*) FILTER (received_at::DATE - date > 3) AS n_late,
       count(*) FILTER (date < DATE '2013-01-01') AS n_before_cutoff,
       max(received_at::DATE - date)::INT AS max_delay_days
FROM bar_batches
GROUP BY ALL
