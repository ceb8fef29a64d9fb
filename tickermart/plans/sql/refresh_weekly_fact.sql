WITH means AS ($weekly_volume_means)
$fact_after_upsert
