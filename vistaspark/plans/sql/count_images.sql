-- Total, valid and invalid image rows.
SELECT count(*) AS images_total,
       count(*) FILTER (WHERE coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false)) AS images_valid,
       count(*) FILTER (WHERE NOT coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false)) AS images_invalid
FROM images
