SELECT file, CASE WHEN contains(file[2:], 'csv') THEN '1' ELSE '0' END AS tipo, strlen(content) AS size_bytes
FROM landing_files
