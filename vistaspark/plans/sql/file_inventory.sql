-- Files, bytes and empty files per camera, day and extension.
WITH t AS (
  SELECT split_part(substr(path, strpos(path, '/ingest/images/') + 15), '/', 1) AS camera,
         split_part(substr(path, strpos(path, '/ingest/images/') + 15), '/', 2) AS day,
         regexp_extract(path, '[^/]*$') AS base, length
  FROM image_files)
SELECT camera, day,
       CASE WHEN strpos(base, '.') > 0 THEN lower(regexp_extract(base, '[^.]*$')) END AS extension,
       count(*) AS n_files, sum(length) AS total_bytes, count(*) FILTER (WHERE length = 0) AS n_empty
FROM t GROUP BY ALL
