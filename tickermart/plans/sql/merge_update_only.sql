WITH batch AS (SELECT * FROM ($last_received) SEMI JOIN staging_bars USING (date, volume, name))
$staging_after_upsert
