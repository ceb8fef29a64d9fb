SELECT name, date, volume, median(volume::DOUBLE) OVER w AS usual_volume, volume / usual_volume AS ratio
FROM ($daily_bars)
WINDOW w AS (PARTITION BY name ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND volume > 3 * usual_volume
