-- Invalid image rows with the first failing check.
SELECT * FROM (
  SELECT image.origin AS origin,
         CASE WHEN image.mode = -1 THEN 'undecodable'
              WHEN NOT coalesce((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3)
                                OR (image.mode = 24 AND image.nChannels = 4), false) THEN 'bad_mode'
              WHEN NOT coalesce(image.height > 0 AND image.width > 0, false) THEN 'bad_size'
              WHEN NOT coalesce(octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false)
                THEN 'bad_length'
         END AS reason,
         image.height AS height, image.width AS width, image.nChannels AS nChannels, image.mode AS mode,
         octet_length(image.data) AS n_bytes
  FROM images) t
WHERE reason IS NOT NULL
