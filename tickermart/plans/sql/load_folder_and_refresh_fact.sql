WITH delivered AS ($landing_bars),
batch AS (SELECT * FROM delivered),
bars AS (SELECT * FROM ($staging_after_upsert) WHERE $load_is_accepted),
means AS ($means_of_bars)
$fact_after_upsert
