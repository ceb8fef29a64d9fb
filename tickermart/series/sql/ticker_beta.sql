SELECT name, count(*) AS n_returns,
       CASE WHEN max(m) - min(m) > 1e-15 THEN regr_slope(r, m) END AS beta,
       CASE WHEN max(m) - min(m) > 1e-15 THEN regr_intercept(r, m) END AS alpha,
       CASE WHEN max(m) - min(m) > 1e-15 AND max(r) - min(r) > 1e-15 THEN corr(r, m) END AS correlation
FROM (SELECT name, r, avg(r) OVER (PARTITION BY date) AS m FROM ($clipped_returns))
GROUP BY name
HAVING count(*) >= 60
