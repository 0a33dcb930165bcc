-- Per ordered pair of annotators: shared images, the first one's faces there, and how many the second also labelled (IoU >= 0.5).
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
a AS (SELECT * FROM c WHERE annotator IS NOT NULL),
labelled AS (SELECT origin, annotator, count(*) FILTER (WHERE label = 'face') AS n_faces FROM a GROUP BY origin, annotator),
totals AS (
  SELECT p.annotator AS annotator_a, q.annotator AS annotator_b, count(*) AS shared_images, sum(p.n_faces) AS faces_a
  FROM labelled p JOIN labelled q ON p.origin = q.origin AND p.annotator <> q.annotator
  GROUP BY 1, 2),
faces AS (SELECT * FROM a WHERE label = 'face'),
agreed AS (
  SELECT f.annotator AS annotator_a, g.annotator AS annotator_b, count(DISTINCT f.annotation_id) AS agreed
  FROM faces f JOIN faces g ON f.origin = g.origin AND f.annotator <> g.annotator
  WHERE (greatest(0, least(f.x + f.width, g.x + g.width) - greatest(f.x, g.x))
         * greatest(0, least(f.y + f.height, g.y + g.height) - greatest(f.y, g.y)))::DOUBLE
        / (f.width::BIGINT * f.height + g.width::BIGINT * g.height
           - greatest(0, least(f.x + f.width, g.x + g.width) - greatest(f.x, g.x))
             * greatest(0, least(f.y + f.height, g.y + g.height) - greatest(f.y, g.y)))::DOUBLE >= 0.5
  GROUP BY 1, 2)
SELECT t.annotator_a, t.annotator_b, t.shared_images, t.faces_a, coalesce(g.agreed, 0) AS agreed,
       CASE WHEN t.faces_a > 0 THEN coalesce(g.agreed, 0) / t.faces_a END AS agreement
FROM totals t LEFT JOIN agreed g USING (annotator_a, annotator_b)
