-- The fact rows with a well-formed week key, and a number that orders these keys by time.
SELECT *, try_cast(year_week[1:6] || CASE WHEN year_week[5:8] IN ('0152', '0153') THEN '0'
                                          WHEN year_week[5:8] = '1201' THEN '2'
                                          ELSE '1' END || year_week[7:8] AS BIGINT) AS week_order
FROM weekly_fact
WHERE regexp_full_match(year_week, '[0-9]{8}')
