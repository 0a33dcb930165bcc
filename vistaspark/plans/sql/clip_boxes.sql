-- Raw boxes of reports on valid images clipped to the image bounds.
WITH d AS (SELECT DISTINCT detection_id, origin, faces FROM detections WHERE faces IS NOT NULL),
     v AS (SELECT image.origin AS origin, image.width AS iw, image.height AS ih FROM images WHERE coalesce(((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3) OR (image.mode = 24 AND image.nChannels = 4)) AND image.height > 0 AND image.width > 0 AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels, false)),
     b AS (SELECT d.detection_id, CAST(i AS INTEGER) AS pos, d.faces[i + 1] AS f, v.iw, v.ih
           FROM d JOIN v ON d.origin = v.origin, range(0, len(d.faces)) AS r(i)),
     c AS (SELECT detection_id, pos, f, greatest(f.x, 0) AS x1, greatest(f.y, 0) AS y1,
                  least(f.x + f.width, iw) AS x2, least(f.y + f.height, ih) AS y2
           FROM b WHERE f.x IS NOT NULL AND f.y IS NOT NULL AND f.width IS NOT NULL AND f.height IS NOT NULL)
SELECT detection_id, pos, x1 AS x, y1 AS y, x2 - x1 AS width, y2 - y1 AS height,
       (x1 <> f.x OR y1 <> f.y OR x2 <> f.x + f.width OR y2 <> f.y + f.height) AS clipped
FROM c WHERE x2 > x1 AND y2 > y1
