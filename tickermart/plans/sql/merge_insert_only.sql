WITH batch AS (SELECT * FROM bar_batches ANTI JOIN staging_bars USING (date, volume, name))
$staging_after_upsert
