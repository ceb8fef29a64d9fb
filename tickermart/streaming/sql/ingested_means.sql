-- The fact after all later deliveries, without its stamps, which depend on how they were split into runs.
WITH batch AS (
    SELECT * FROM ($arriving_bars)
    WHERE NOT damaged AND $has_key
    QUALIFY row_number() OVER (PARTITION BY date, volume, name ORDER BY modified_at DESC, file DESC, line_no DESC) = 1
),
bars AS ($staging_after_upsert),
means AS ($means_of_bars)
SELECT * EXCLUDE (created_at) FROM ($fact_after_upsert)
