-- Distinct label rows with normalized labels and usable boxes, one per annotation_id.
WITH d AS (SELECT DISTINCT * FROM annotations),
     n AS (SELECT annotation_id, origin, x, y, width, height,
                  lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, annotator, created_at FROM d)
SELECT * FROM n
WHERE label IN ('face', 'not_face', 'ignore') AND x IS NOT NULL AND y IS NOT NULL
  AND width IS NOT NULL AND height IS NOT NULL AND width > 0 AND height > 0
