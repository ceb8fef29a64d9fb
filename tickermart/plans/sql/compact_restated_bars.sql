SELECT *, count(*) OVER (PARTITION BY name, date) - 1 AS n_removed
FROM (SELECT $nan_as_null FROM staging_bars WHERE $has_key)
QUALIFY row_number() OVER (
    PARTITION BY name, date
    ORDER BY volume DESC, created_at DESC NULLS LAST, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
) = 1
