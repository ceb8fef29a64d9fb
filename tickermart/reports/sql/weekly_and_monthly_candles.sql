SELECT name, period, date_trunc(period, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_days,
       sum(d.close * d.volume) / nullif(sum(d.volume), 0) AS vwap
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ($daily_bars)) d
GROUP BY name, period, period_start
