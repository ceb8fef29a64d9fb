SELECT date, count(*) FILTER (close > previous_close) AS n_up, count(*) FILTER (close < previous_close) AS n_down,
       count(*) FILTER (close = previous_close) AS n_flat, avg(r) AS mean_return,
       100 * exp(sum(avg(r)) OVER (ORDER BY date)) AS index_level
FROM ($clipped_returns)
GROUP BY date
