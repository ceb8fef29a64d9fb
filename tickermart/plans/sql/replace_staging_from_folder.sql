WITH delivered AS ($landing_bars),
verdict AS (
    SELECT EXISTS (SELECT 1 FROM landing_files WHERE contains(file[2:], 'csv'))
           AND NOT EXISTS (SELECT 1 FROM delivered WHERE damaged) AS accepted
)
SELECT * FROM staging_bars WHERE NOT (SELECT accepted FROM verdict)
UNION ALL
SELECT date, open, high, low, close, volume, name, NULL FROM delivered WHERE (SELECT accepted FROM verdict)
