WITH delivered AS ($landing_bars),
batch AS (SELECT * FROM delivered WHERE $load_is_accepted)
$staging_after_upsert
