WITH files AS (SELECT * FROM landing_files)
SELECT * FROM ($file_bars)
