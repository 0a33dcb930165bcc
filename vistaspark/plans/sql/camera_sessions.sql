-- Sessions per camera separated by gaps of more than 30 minutes.
WITH d AS (SELECT DISTINCT detection_id, camera, origin, detected_at FROM detections WHERE camera IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(detected_at) OVER w IS NULL
                            OR detected_at - lag(detected_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
           FROM d WINDOW w AS (PARTITION BY camera ORDER BY detected_at, detection_id)),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY camera ORDER BY detected_at, detection_id
                                    ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT camera, min(detected_at) AS session_start, max(detected_at) AS session_end,
       count(*) AS n_reports, count(DISTINCT origin) AS n_origins
FROM s GROUP BY camera, sid
