SELECT CASE grouping(year, month, name) WHEN 0 THEN 'ticker' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, name, $fact_totals
FROM (SELECT *, year_week[1:4] AS year, year_week[5:6] AS month FROM weekly_fact)
GROUP BY ROLLUP (year, month, name)
HAVING count(*) > 0
