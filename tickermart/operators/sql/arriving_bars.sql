WITH files AS (SELECT * FROM arriving_files)
SELECT * FROM ($file_bars)
