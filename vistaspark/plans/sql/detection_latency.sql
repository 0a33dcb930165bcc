-- Latency percentiles (nearest rank), maximum and late reports per camera.
WITH d AS (SELECT DISTINCT detection_id, camera, detected_at, received_at FROM detections WHERE camera IS NOT NULL),
     l AS (SELECT camera, (epoch_us(received_at) - epoch_us(detected_at)) / 1e6 AS lat FROM d),
     r AS (SELECT camera, lat, row_number() OVER (PARTITION BY camera ORDER BY lat) AS rn,
                  count(*) OVER (PARTITION BY camera) AS n FROM l)
SELECT camera, any_value(n) AS n_reports,
       max(lat) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_s,
       max(lat) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_s,
       max(lat) AS max_s, count(*) FILTER (WHERE lat > 3600) AS n_late
FROM r GROUP BY camera
