WITH files AS (SELECT * FROM landing_files WHERE contains(file[2:], 'csv') ORDER BY file LIMIT 5),
delivered AS ($file_bars),
batch AS (SELECT * FROM delivered WHERE $load_is_accepted)
$staging_after_upsert
