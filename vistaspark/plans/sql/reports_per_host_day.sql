-- Runs, reports and raw hits per worker host and UTC day.
WITH d AS (SELECT DISTINCT detection_id, run_id, detected_at, faces FROM detections)
SELECT r.host, CAST(timezone('UTC', d.detected_at) AS DATE) AS day, count(DISTINCT d.run_id) AS n_runs,
       count(*) AS n_reports, sum(coalesce(len(d.faces), 0)) AS n_raw_hits
FROM d JOIN detector_runs r ON d.run_id = r.run_id
GROUP BY r.host, day
