-- Each distinct report once.
SELECT DISTINCT detection_id, run_id, origin, camera, detected_at, received_at, faces FROM detections
