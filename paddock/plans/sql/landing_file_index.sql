-- Landed result files by the window label and dataset carried in their names.
SELECT file_name, landed_at,
       CAST(try_strptime(substr(file_name, 1, 19), '%Y-%m-%d_%H-%M-%S') AS TIMESTAMPTZ) AS window_start,
       CASE WHEN length(file_name) > 20 THEN regexp_replace(substr(file_name, 21), '\.json$', '') END AS dataset,
       CAST(length(body) AS BIGINT) AS body_length
FROM result_files
