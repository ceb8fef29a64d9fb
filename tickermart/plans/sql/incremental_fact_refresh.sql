WITH batch AS ($last_received),
touched AS (SELECT $week_key AS year_week, name, volume::VARCHAR AS volume FROM batch WHERE date >= DATE '2013-01-01'),
bars AS ($staging_after_upsert),
means AS (SELECT * FROM ($means_of_bars) SEMI JOIN touched USING (year_week, name, volume))
$fact_after_upsert
