-- The data lines of the price files in `files` as bars, with a flag for damage.
WITH texts AS (
    SELECT file, modified_at, line_no, line, len(fields) > len(header) AS too_long,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN f END
            FOR f IN [fields[list_position(header, c)] FOR c IN ['date', 'open', 'high', 'low', 'close', 'volume']]] AS t,
           nullif(fields[list_position(header, 'Name')], '') AS name
    FROM ($file_lines)
    WHERE NOT is_header
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t[1], '\d{4}-\d\d-\d\d') AND t[1] >= '0001' THEN try_cast(t[1] AS DATE) END AS date,
           [CASE WHEN regexp_full_match(f, '-?\d+(\.\d+)?') THEN try_cast(f AS DOUBLE) END FOR f IN t[2:5]] AS p,
           CASE WHEN regexp_full_match(t[6], '[+-]?\d+') THEN try_cast(t[6] AS BIGINT) END AS volume
    FROM texts
)
SELECT file, modified_at, line_no, line, date, p[1] AS open, p[2] AS high, p[3] AS low, p[4] AS close, volume, name,
       too_long OR list_count(t) > list_count(p) + (date IS NOT NULL)::INT + (volume IS NOT NULL)::INT AS damaged
FROM typed
