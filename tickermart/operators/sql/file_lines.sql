-- The non-empty lines of the price files in `files`, split into fields, each with its file's header.
WITH texts AS (
    SELECT file, modified_at,
           string_split(CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END, chr(10)) AS lines
    FROM files
    WHERE contains(file[2:], 'csv')
), numbered AS (
    SELECT file, modified_at, unnest(lines) AS raw, unnest(range(1, len(lines) + 1)) AS line_no FROM texts
), trimmed AS (
    SELECT file, modified_at, line_no, CASE WHEN ends_with(raw, chr(13)) THEN raw[:-2] ELSE raw END AS line
    FROM numbered
), split AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '"[^"]*"') THEN f[2:-2] ELSE f END FOR f IN string_split(line, ',')] AS fields
    FROM trimmed
    WHERE line <> ''
)
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM split
WINDOW in_file AS (PARTITION BY file ORDER BY line_no)
