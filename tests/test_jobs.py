"""Jobs checked against other jobs over the whole test tables.

Where a job has no SQL statement of its result, it must still agree exactly
with a job that computes the same totals another way.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from vistaspark.functions.columns import valid_image
from vistaspark.plans import label_jobs


def test_recall_by_face_size_sums_to_run_totals(spark, sf001):
    sizes = label_jobs.detection_recall_by_face_size(spark, sf001)
    assert sizes.filter((F.col("n_found") > F.col("n_faces")) | (F.col("width_to") - F.col("width_from") != 8)).count() == 0
    per_run = {
        r.run_id: (r.found, r.faces)
        for r in sizes.groupBy("run_id").agg(F.sum("n_found").alias("found"), F.sum("n_faces").alias("faces")).collect()
    }
    totals = {
        r.run_id: (r.tp, r.tp + r.fn)
        for r in label_jobs.evaluate_runs(spark, sf001).collect()
        if r.tp + r.fn > 0
    }
    assert per_run and per_run == totals


def test_missed_false_and_per_camera_add_up_to_run_totals(spark, sf001):
    totals = {r.run_id: (r.tp, r.fp, r.fn) for r in label_jobs.evaluate_runs(spark, sf001).collect()}
    missed = {r.run_id: r["count"] for r in label_jobs.missed_faces(spark, sf001).groupBy("run_id").count().collect()}
    false = {r.run_id: r["count"] for r in label_jobs.false_positive_boxes(spark, sf001).groupBy("run_id").count().collect()}
    assert missed and false
    assert {k: v for k, v in missed.items()} == {k: fn for k, (_, _, fn) in totals.items() if fn}
    assert {k: v for k, v in false.items()} == {k: fp for k, (_, fp, _) in totals.items() if fp}
    by_camera = label_jobs.evaluate_runs_by_camera(spark, sf001)
    sums = by_camera.groupBy("run_id").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    assert {r.run_id: (r.tp, r.fp, r.fn) for r in sums.collect()} == totals
    assert by_camera.select("camera").distinct().count() > 1


def test_run_regressions_on_built_tables(spark, scratch):
    import datetime as dt
    import os

    from pyspark.sql import types as T

    from vistaspark.functions.columns import BOXES

    utc = dt.timezone.utc
    t0 = dt.datetime(2026, 3, 1, tzinfo=utc)
    f = "file:///mnt/frames/cam-1/d/u"
    a, b, c = (10, 10, 20, 20), (50, 10, 20, 20), (5, 40, 16, 16)
    annotations = [
        (1, f"{f}/o1.png", *a, "face", "ann-1", t0),
        (2, f"{f}/o1.png", *b, "face", "ann-1", t0),
        (3, f"{f}/o2.png", *c, "Face", "ann-1", t0),
        (4, f"{f}/o3.png", *c, "not_face", "ann-1", t0),
    ]
    runs = [
        (1, 12, 1.1, 0, None, None, t0, "h1"),
        (2, 12, 1.1, 0, None, None, t0 + dt.timedelta(days=1), "h1"),
        (3, 12, 1.2, 0, None, None, t0 + dt.timedelta(days=1), "h2"),  # same start as run 2: run_id decides
        (4, 13, 1.1, 0, None, None, t0, "h1"),
    ]

    def box(x, y, w, h):
        return {"x": x, "y": y, "width": w, "height": h}

    reports = [
        (10, 1, "o1", [box(*a), box(*b)]),
        (10, 1, "o1", [box(*a), box(*b)]),  # the same report twice
        (11, 2, "o1", [box(*a)]),  # loses a face found by run 1
        (12, 3, "o1", [box(*a), box(*b)]),
        (13, 1, "o2", [box(*c)]),
        (14, 2, "o2", []),  # loses the face of o2
        (15, 3, "o2", None),
        (16, 4, "o1", []),  # only run of model 13
        (17, 1, "o3", [box(*c)]),
        (18, 2, "o3", []),
    ]
    det_rows = [
        (i, run, f"{f}/{o}.png", "cam-1", t0 + dt.timedelta(days=run, hours=1), t0 + dt.timedelta(days=run, hours=2), faces)
        for i, run, o, faces in reports
    ]
    det_schema = T.StructType(
        [
            T.StructField("detection_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("origin", T.StringType()),
            T.StructField("camera", T.StringType()),
            T.StructField("detected_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("faces", BOXES),
        ]
    )
    spark.createDataFrame(det_rows, det_schema).write.parquet(os.path.join(scratch, "detections.parquet"))
    spark.createDataFrame(
        runs,
        "run_id long, cascade_id long, scale_factor double, min_neighbors int, min_size int, max_size int, "
        "started_at timestamp, host string",
    ).write.parquet(os.path.join(scratch, "detector_runs.parquet"))
    spark.createDataFrame(
        annotations,
        "annotation_id long, origin string, x int, y int, width int, height int, label string, annotator string, "
        "created_at timestamp",
    ).write.parquet(os.path.join(scratch, "annotations.parquet"))

    got = {tuple(r) for r in label_jobs.run_regressions(spark, scratch).collect()}
    assert got == {(12, f"{f}/o1.png", 1, 2, 2, 1, 2), (12, f"{f}/o2.png", 1, 2, 1, 0, 1)}


def test_clean_annotations_job_writes_quarantine_table(spark, scratch):
    import datetime as dt
    import os

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "o", 1, 1, 10, 10, " Face ", "ann-1", at),
        (1, "o", 1, 1, 10, 10, " Face ", "ann-1", at),  # repeated row
        (2, "o", 1, 1, None, 10, "face", "ann-1", at),  # no width
        (3, "o", 1, 1, 10, 10, "person", "ann-1", at),  # unknown label
        (4, "o", 1, 1, 10, 0, "ignore", "ann-2", at),  # empty box
        (4, "o", 1, 1, 10, 0, "ignore", "ann-2", at),
        (5, "p", -3, 2, 10, 10, "NOT_FACE", "ann-2", at),
    ]
    schema = (
        "annotation_id long, origin string, x int, y int, width int, height int, label string, annotator string, "
        "created_at timestamp"
    )
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "annotations.parquet"))
    target = os.path.join(scratch, "quarantine")
    clean = label_jobs.clean_annotations(spark, scratch, quarantine_dir=target)
    assert sorted((r.annotation_id, r.label) for r in clean.collect()) == [(1, "face"), (5, "not_face")]
    held = spark.read.parquet(target)
    assert sorted((r.annotation_id, r.label) for r in held.collect()) == [(2, "face"), (3, "person"), (4, "ignore")]


def test_index_and_history_tables_equal_direct_results(spark, sf001, scratch):
    import os

    from vistaspark.operators import detections as det
    from vistaspark.operators.history import face_history
    from vistaspark.plans import detection_jobs
    from vistaspark.sources.tables import read_table

    reports = read_table(spark, sf001, "detections")
    index_dir = os.path.join(scratch, "index")
    index = detection_jobs.merge_latest_detections(spark, sf001, index_dir=index_dir)
    assert sorted(map(tuple, index.collect())) == sorted(map(tuple, det.merge_latest(reports).collect()))
    again = detection_jobs.merge_latest_detections(spark, sf001, index_dir=index_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, index.collect()))
    history = detection_jobs.face_index_history(spark, sf001, table_dir=os.path.join(scratch, "history"))
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, face_history(reports).collect()))
    current = {r.origin: r.detection_id for r in history.filter("is_current").collect()}
    assert current == {r.origin: r.detection_id for r in index.collect()}


def test_earlier_face_index_holds_only_what_had_arrived(spark, scratch):
    import datetime as dt

    from vistaspark.plans import detection_jobs

    def at(hour: int) -> dt.datetime:
        return dt.datetime(2026, 4, 14, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, 1, "a", "c", at(8), at(9), []),
        (1, 1, "a", "c", at(8), at(9), []),
        (2, 1, "a", "c", at(10), at(15), []),
        (3, 1, "a", "c", at(11), at(16), []),
        (4, 1, "b", "c", at(7), at(17), []),
    ]
    spark.createDataFrame(
        rows,
        "detection_id long, run_id long, origin string, camera string, detected_at timestamp, received_at timestamp, "
        "faces array<struct<x int, y int, width int, height int>>",
    ).write.parquet(scratch + "/detections.parquet")

    def index(as_of: str) -> dict:
        return {r["origin"]: r["detection_id"] for r in detection_jobs.face_index_as_of(spark, scratch, as_of).collect()}

    assert index("2026-04-14T08:59:59Z") == {}
    assert index("2026-04-14T15:00:00Z") == {"a": 2}
    latest = {r["origin"]: r["detection_id"] for r in detection_jobs.merge_latest_detections(spark, scratch).collect()}
    assert index("2026-04-14T17:00:00Z") == latest == {"a": 3, "b": 4}


def test_images_with_equal_pixels_and_size_are_duplicates(spark, scratch):
    from vistaspark.plans import image_jobs

    same = bytes(range(6))
    images = [("b", 1, 6, 1, 0, same), ("a", 1, 6, 1, 0, same), ("turned", 6, 1, 1, 0, same), ("other", 1, 6, 1, 0, bytes(6))]
    spark.createDataFrame(
        [(image,) for image in images],
        "image struct<origin string, height int, width int, nChannels int, mode int, data binary>",
    ).write.parquet(scratch + "/images.parquet")
    found = image_jobs.duplicate_images(spark, scratch).select("height", "width", "n_images", "origins").collect()
    assert [tuple(r) for r in found] == [(1, 6, 2, ["a", "b"])]


def test_quarantine_and_clash_tables_are_written(spark, sf001, scratch):
    import os

    from vistaspark.plans import file_jobs, image_jobs
    from vistaspark.sources.tables import read_table

    q_dir = os.path.join(scratch, "image_quarantine")
    bad = image_jobs.validate_images(spark, sf001, quarantine_dir=q_dir)
    images = read_table(spark, sf001, "images")
    assert bad.count() > 0 and bad.count() + images.filter(valid_image("image")).count() == images.count()

    f_dir = os.path.join(scratch, "file_quarantine")
    report = file_jobs.file_decode_report(spark, sf001, quarantine_dir=f_dir)
    held = {r.path: r.status for r in spark.read.parquet(f_dir).collect()}
    assert held and held == {r.path: r.status for r in report.filter(F.col("status").isin("undecodable", "empty")).collect()}

    c_dir = os.path.join(scratch, "clashes")
    written = file_jobs.write_images(spark, sf001, out_dir=os.path.join(scratch, "out"), clash_dir=c_dir)
    clashes = spark.read.parquet(c_dir).collect()
    paths = {r.out_path for r in written.select("out_path").collect()}
    assert clashes and all(r.out_path in paths and r.origin > r.written_origin for r in clashes)
    assert len(paths) + len(clashes) == images.filter(valid_image("image")).count()


def test_hard_negative_crops_equal_direct_slices(spark, sf001):
    import numpy as np

    from vistaspark.functions import pixels
    from vistaspark.sources.tables import read_table

    images = {
        r.image.origin: r.image
        for r in read_table(spark, sf001, "images").filter(valid_image("image")).collect()
    }
    want = set()
    for r in label_jobs.false_positive_boxes(spark, sf001).collect():
        img = images.get(r.origin)
        if img is None:
            continue
        x1, y1 = max(r.x, 0), max(r.y, 0)
        x2, y2 = min(r.x + r.width, img.width), min(r.y + r.height, img.height)
        if x2 <= x1 or y2 <= y1:
            continue
        gray = np.frombuffer(pixels.grayscale(img.height, img.width, img.nChannels, bytes(img.data)), dtype=np.uint8)
        crop = gray.reshape(img.height, img.width)[y1:y2, x1:x2].tobytes()
        want.add((r.run_id, r.origin, x1, y1, x2 - x1, y2 - y1, crop))
    got = {(*tuple(r)[:6], bytes(r.data)) for r in label_jobs.hard_negative_crops(spark, sf001).collect()}
    assert want and got == want
