-- Valid images that no report names.
SELECT image.origin AS origin, split_part(substr(image.origin, strpos(image.origin, '/mnt/frames/') + 12), '/', 1) AS camera, image.height AS height, image.width AS width
FROM images
WHERE coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false) AND image.origin NOT IN (SELECT origin FROM detections)
