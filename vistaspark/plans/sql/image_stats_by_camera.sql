-- Per camera: all images, valid images, channel mix and mean size of valid ones.
WITH t AS (SELECT split_part(substr(image.origin, strpos(image.origin, '/mnt/frames/') + 12), '/', 1) AS camera, coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false) AS valid, image.mode AS mode,
                  image.width AS width, image.height AS height FROM images)
SELECT camera, count(*) AS n_images, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE valid AND mode = 0) AS n_gray,
       count(*) FILTER (WHERE valid AND mode = 16) AS n_bgr,
       count(*) FILTER (WHERE valid AND mode = 24) AS n_bgra,
       avg(width) FILTER (WHERE valid) AS avg_width, avg(height) FILTER (WHERE valid) AS avg_height
FROM t GROUP BY camera
