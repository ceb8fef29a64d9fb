WITH bars AS (SELECT $finite_prices FROM staging_bars),
means AS ($means_of_bars)
SELECT name, count(*) FILTER (f.name IS NULL) AS n_missing, count(*) FILTER (m.name IS NULL) AS n_orphaned,
       count(*) FILTER (f.name = m.name) AS n_shared,
       max(list_max([abs(d) FOR d IN [m.media_open - f.media_open, m.media_close - f.media_close,
                                      m.media_high - f.media_high, m.media_low - f.media_low] IF isfinite(d)])) AS max_difference
FROM means m FULL JOIN weekly_fact f USING (year_week, name, volume)
GROUP BY 1
