-- Sets of non-empty files with identical bytes.
SELECT md5(content) AS digest, length, count(*) AS n_files, list_sort(list(path)) AS paths
FROM image_files WHERE length > 0
GROUP BY content, length HAVING count(*) >= 2
