WITH files AS (SELECT * FROM arriving_files),
cells AS (
    SELECT file, is_header, position, header[position] AS column_name, fields[position] AS field,
           coalesce(field, '') = '' OR (column_name <> 'Name' AND field IN ('NA', 'N/A', 'NaN', 'NULL')) AS missing
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INT AS position FROM ($file_lines))
)
SELECT file, position, column_name,
       CASE WHEN bool_and(NOT missing AND regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL)
                 FILTER (NOT is_header) THEN 'bigint'
            WHEN bool_and(missing OR regexp_full_match(field, '-?\d+(\.\d+)?')) FILTER (NOT is_header) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (missing AND NOT is_header) AS n_null,
       ['date', 'open', 'high', 'low', 'close', 'volume', 'Name'][position] IS NOT DISTINCT FROM column_name AS expected
FROM cells
GROUP BY file, position, column_name
