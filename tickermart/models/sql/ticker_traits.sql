SELECT *
FROM (SELECT name, stddev_samp(r) AS volatility FROM ($clipped_returns) GROUP BY name HAVING count(*) >= 20)
JOIN (
    SELECT name, avg(ln(1 + volume::DOUBLE)) AS log_volume, avg(ln(close)) AS log_close FROM ($daily_bars) GROUP BY name
) USING (name)
