WITH used AS (
    SELECT DISTINCT * EXCLUDE (created_at) FROM staging_bars
    WHERE $has_key AND volume > 0 AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
), links AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM used a JOIN used b USING (date, open, high, low, close, volume)
    WHERE a.name <> b.name
    GROUP BY ALL
    HAVING count(DISTINCT date) >= 5
)
SELECT name, group_name, group_size,
       first_value(name) OVER (PARTITION BY group_name ORDER BY last_date DESC, name) AS current_name
FROM ($groups_of_links) JOIN (SELECT name, max(date) AS last_date FROM used GROUP BY name) USING (name)
