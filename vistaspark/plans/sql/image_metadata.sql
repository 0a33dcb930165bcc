-- Image rows flattened to plain columns, invalid rows included.
SELECT image.origin AS origin, image.height AS height, image.width AS width,
       image.nChannels AS nChannels, image.mode AS mode, octet_length(image.data) AS n_bytes
FROM images
