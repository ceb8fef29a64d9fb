SELECT * FROM (
    SELECT file, line_no,
           CASE WHEN damaged THEN 'damaged'
                WHEN NOT $has_key THEN 'null_key'
                WHEN row_number() OVER last_first > 1 THEN 'superseded' END AS reason,
           line
    FROM ($arriving_bars)
    WINDOW last_first AS (PARTITION BY damaged, date, volume, name ORDER BY modified_at DESC, file DESC, line_no DESC)
)
WHERE reason IS NOT NULL
