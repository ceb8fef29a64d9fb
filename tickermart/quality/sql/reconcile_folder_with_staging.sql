WITH sides AS (
    SELECT 'folder' AS side, date, open, high, low, close, volume, name FROM ($landing_bars) WHERE NOT damaged
    UNION ALL
    SELECT 'staging', * EXCLUDE (created_at) FROM staging_bars
), keys AS (
    SELECT name,
           CASE WHEN count(DISTINCT side) = 1 THEN min(side)
                WHEN count(DISTINCT [open, high, low, close]) = 1 THEN 'same' ELSE 'different' END AS state
    FROM (SELECT $nan_as_null FROM sides WHERE $has_key)
    GROUP BY name, date, volume
)
SELECT name, count(*) FILTER (state = 'folder') AS n_folder_only, count(*) FILTER (state = 'staging') AS n_staging_only,
       count(*) FILTER (state = 'same') AS n_same, count(*) FILTER (state = 'different') AS n_different
FROM keys
GROUP BY name
