-- Distinct reports about origins missing from the image table, per camera.
WITH d AS (SELECT DISTINCT detection_id, camera, origin FROM detections)
SELECT camera, count(*) AS n_reports, count(DISTINCT origin) AS n_origins FROM d
WHERE origin NOT IN (SELECT image.origin FROM images)
GROUP BY camera
