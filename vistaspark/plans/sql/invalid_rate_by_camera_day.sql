-- Share of invalid images per camera and capture day.
WITH t AS (SELECT split_part(substr(image.origin, strpos(image.origin, '/mnt/frames/') + 12), '/', 1) AS camera, split_part(substr(image.origin, strpos(image.origin, '/mnt/frames/') + 12), '/', 2) AS day, coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false) AS valid FROM images)
SELECT camera, day, count(*) AS n_images, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       (count(*) FILTER (WHERE NOT valid))::DOUBLE / count(*) AS invalid_share
FROM t GROUP BY camera, day
