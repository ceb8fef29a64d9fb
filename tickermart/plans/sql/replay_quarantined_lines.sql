WITH files AS (SELECT * FROM arriving_files),
texts AS (
    SELECT file, modified_at, line_no, len(fields) > len(header) AS too_long,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', 'None', '#N/A') THEN f END
            FOR f IN [fields[list_position(header, c)] FOR c IN ['date', 'open', 'high', 'low', 'close', 'volume']]] AS t,
           nullif(fields[list_position(header, 'Name')], '') AS name
    FROM ($file_lines)
    WHERE NOT is_header
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t[1], '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN try_cast(t[1] AS DATE)
                WHEN regexp_full_match(t[1], '\d\d/\d\d/\d{4}') THEN try_strptime(t[1], ['%m/%d/%Y', '%d/%m/%Y'])::DATE
                END AS any_date,
           CASE WHEN year(any_date) > 0 THEN any_date END AS date,
           [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE))
                 THEN try_cast(f AS DOUBLE) END FOR f IN t[2:5]] AS p,
           CASE WHEN regexp_full_match(t[6], '[+-]?\d+') THEN try_cast(t[6] AS BIGINT) END AS volume
    FROM texts
), readable AS (
    SELECT file, line_no, date, p[1] AS open, p[2] AS high, p[3] AS low, p[4] AS close, volume, name,
           row_number() OVER (PARTITION BY date, volume, name ORDER BY modified_at DESC, file DESC, line_no DESC) AS age
    FROM typed
    WHERE NOT too_long AND list_count(t) = list_count(p) + (date IS NOT NULL)::INT + (volume IS NOT NULL)::INT
)
SELECT file, line_no,
       CASE WHEN age IS NULL THEN 'damaged' WHEN date IS NULL OR volume IS NULL OR name IS NULL THEN 'null_key'
            WHEN age > 1 THEN 'superseded' ELSE 'loaded' END AS outcome,
       date, open, high, low, close, volume, name
FROM (SELECT file, line_no FROM ($file_bars) WHERE damaged) LEFT JOIN readable USING (file, line_no)
