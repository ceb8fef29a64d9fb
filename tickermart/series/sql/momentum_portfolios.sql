-- The backtest on the split-adjusted daily bars in `adjusted`.
WITH closes AS (
    SELECT name, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
    FROM adjusted WHERE NOT coalesce(close < low, false) AND NOT coalesce(close > high, false)
    GROUP BY ALL
), held AS (
    SELECT bought.name, (bought.month + INTERVAL 1 MONTH)::DATE AS held_in, round(recent.close / early.close, 9) AS momentum,
           coalesce(sold.close / bought.close - 1, 0) AS gain
    FROM closes bought
    JOIN closes recent ON recent.name = bought.name AND recent.month = bought.month - INTERVAL 1 MONTH
    JOIN closes early ON early.name = bought.name AND early.month = bought.month - INTERVAL 6 MONTH
    LEFT JOIN closes sold ON sold.name = bought.name AND sold.month = bought.month + INTERVAL 1 MONTH
    WHERE bought.month < (SELECT max(month) FROM closes)
), members AS (
    SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY held_in ORDER BY momentum, name) - 1)
                   // count(*) OVER (PARTITION BY held_in))::INT AS quintile
    FROM held
)
SELECT this.held_in AS month, this.quintile, count(*) AS n_tickers, count(*) - count(earlier.name) AS n_entered,
       avg(this.gain) AS mean_return,
       product(1 + avg(this.gain)) OVER (PARTITION BY this.quintile ORDER BY this.held_in) AS growth
FROM members this
LEFT JOIN members earlier
    ON earlier.name = this.name AND earlier.quintile = this.quintile AND earlier.held_in = this.held_in - INTERVAL 1 MONTH
GROUP BY this.held_in, this.quintile
