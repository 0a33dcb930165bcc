-- Pairs of cleaned face labels on the same image, under different ids, with IoU >= 0.8.
WITH n AS (
  SELECT annotation_id, origin, x, y, width, height,
         lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, annotator, created_at
  FROM annotations),
u AS (
  SELECT * FROM n
  WHERE label IN ('face', 'not_face', 'ignore') AND x IS NOT NULL AND y IS NOT NULL
    AND width IS NOT NULL AND height IS NOT NULL AND width > 0 AND height > 0),
c AS (
  SELECT DISTINCT ON (annotation_id) * FROM u
  ORDER BY annotation_id, origin DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST, width DESC NULLS LAST,
           height DESC NULLS LAST, label DESC NULLS LAST, annotator DESC NULLS LAST, created_at DESC NULLS LAST),
f AS (SELECT * FROM c WHERE label = 'face'),
p AS (
  SELECT a.annotation_id AS id_a, b.annotation_id AS id_b, a.origin,
         (greatest(0, least(a.x + a.width, b.x + b.width) - greatest(a.x, b.x))
          * greatest(0, least(a.y + a.height, b.y + b.height) - greatest(a.y, b.y)))::DOUBLE AS inter,
         (a.width::BIGINT * a.height + b.width::BIGINT * b.height)::DOUBLE AS areas,
         a.annotator IS NOT DISTINCT FROM b.annotator AS same_annotator
  FROM f a JOIN f b ON a.origin = b.origin AND a.annotation_id < b.annotation_id)
SELECT id_a, id_b, origin, inter / (areas - inter) AS iou, same_annotator
FROM p WHERE inter / (areas - inter) >= 0.8
