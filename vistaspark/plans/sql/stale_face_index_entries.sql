-- Face-index entries whose run started before the newest run seen on the origin's camera.
WITH d AS (
  SELECT *, coalesce(CASE WHEN strpos(origin, '/mnt/frames/') > 0
                          THEN split_part(list_extract(string_split(origin, '/mnt/frames/'), -1), '/', 1) END,
                     camera) AS cam
  FROM detections),
latest AS (
  SELECT origin, cam, run_id, detected_at FROM (
    SELECT *, row_number() OVER (PARTITION BY origin
                                 ORDER BY detected_at DESC NULLS LAST, received_at DESC NULLS LAST, detection_id DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1),
newest AS (
  SELECT cam, run_id, started_at FROM (
    SELECT p.cam, r.run_id, r.started_at,
           row_number() OVER (PARTITION BY p.cam ORDER BY r.started_at DESC NULLS LAST, r.run_id DESC) AS rn
    FROM (SELECT DISTINCT cam, run_id FROM d WHERE cam IS NOT NULL) p JOIN detector_runs r ON r.run_id = p.run_id)
  WHERE rn = 1)
SELECT l.origin, l.cam AS camera, l.run_id, r.started_at, l.detected_at,
       n.run_id AS newest_run_id, n.started_at AS newest_started_at
FROM latest l
JOIN detector_runs r ON r.run_id = l.run_id
JOIN newest n ON n.cam = l.cam
WHERE r.started_at < n.started_at
