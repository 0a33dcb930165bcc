-- One row per raw box of each distinct report, with both corners.
WITH d AS (SELECT DISTINCT detection_id, origin, faces FROM detections WHERE faces IS NOT NULL)
SELECT d.detection_id, d.origin, CAST(i AS INTEGER) AS pos,
       d.faces[i + 1].x AS x, d.faces[i + 1].y AS y,
       d.faces[i + 1].x + d.faces[i + 1].width AS x2, d.faces[i + 1].y + d.faces[i + 1].height AS y2
FROM d, range(0, len(d.faces)) AS r(i)
