-- Valid images with no usable label.
WITH c AS (
  SELECT origin FROM (SELECT DISTINCT * FROM annotations) d
  WHERE lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('face', 'not_face', 'ignore')
    AND x IS NOT NULL AND y IS NOT NULL AND width > 0 AND height > 0)
SELECT image.origin AS origin, split_part(substr(image.origin, strpos(image.origin, '/mnt/frames/') + 12), '/', 1) AS camera FROM images
WHERE coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false) AND image.origin NOT IN (SELECT origin FROM c)
