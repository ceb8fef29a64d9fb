-- Whether a load of the bars in `delivered` goes through.
EXISTS (SELECT 1 FROM landing_files WHERE contains(file[2:], 'csv'))
AND NOT EXISTS (SELECT 1 FROM delivered WHERE damaged)
AND NOT EXISTS (
    SELECT 1 FROM delivered d SEMI JOIN staging_bars s USING (date, volume, name)
    GROUP BY d.date, d.volume, d.name
    HAVING count(*) > 1
)
