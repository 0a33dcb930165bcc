"""Operators over detection reports.

A report row is (detection_id, run_id, origin, camera, detected_at,
received_at, faces) where ``faces`` holds the detector's raw hits. Reports can
arrive twice; copies share their detection_id.

Scale notes: "latest report per key" is a ``max`` over an ordering struct,
so Spark combines it map-side and a key holding a large share of all rows
never lands whole in one task. Box grouping works inside one report's array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.functions import udfs
from vistaspark.functions.boxes import DEFAULT_EPS, DEFAULT_MIN_NEIGHBORS
from vistaspark.functions.columns import BOX_FIELDS

REPORT_COLUMNS = ("detection_id", "run_id", "origin", "camera", "detected_at", "received_at", "faces")
LATEST_ORDER = ("detected_at", "received_at", "detection_id")


def distinct_reports(detections: DataFrame, *columns: str) -> DataFrame:
    """Each report once. Copies agree in every column, so the key is detection_id.

    Selecting ``columns`` first keeps the shuffle as narrow as the caller needs.
    """
    cols = list(columns) if columns else list(REPORT_COLUMNS)
    if "detection_id" not in cols:
        cols = ["detection_id"] + cols
    return detections.select(*cols).dropDuplicates(["detection_id"])


def dedupe_detections(detections: DataFrame) -> DataFrame:
    """Distinct reports, all columns unchanged."""
    return distinct_reports(detections)


def grouped(faces, min_neighbors=DEFAULT_MIN_NEIGHBORS, eps: float = DEFAULT_EPS):
    """Column of merged boxes (x, y, width, height, hits) for a raw-box array column."""
    m = min_neighbors if not isinstance(min_neighbors, int) else F.lit(min_neighbors)
    return udfs.grouped_boxes(F.col(faces) if isinstance(faces, str) else faces, m, F.lit(float(eps)))


def as_boxes(merged) -> "F.Column":
    """Drop the hit counts from merged boxes."""
    return F.transform(merged, lambda b: F.struct(*[b[n].alias(n) for n in BOX_FIELDS]))


def group_boxes(
    detections: DataFrame, min_neighbors: int = DEFAULT_MIN_NEIGHBORS, eps: float = DEFAULT_EPS
) -> DataFrame:
    """One row per merged box of each distinct report: detection_id, box, hits."""
    reports = distinct_reports(detections, "faces")
    return (
        reports.select("detection_id", F.explode(grouped("faces", min_neighbors, eps)).alias("b"))
        .select("detection_id", *[F.col("b")[n].alias(n) for n in BOX_FIELDS], F.col("b")["hits"].alias("hits"))
    )


def explode_faces(detections: DataFrame) -> DataFrame:
    """One row per raw box with both corners; null fields give null corners."""
    reports = distinct_reports(detections, "origin", "faces")
    b = F.col("b")
    return reports.select("detection_id", "origin", F.posexplode("faces").alias("pos", "b")).select(
        "detection_id",
        "origin",
        F.col("pos").cast("int").alias("pos"),
        b["x"].alias("x"),
        b["y"].alias("y"),
        (b["x"] + b["width"]).alias("x2"),
        (b["y"] + b["height"]).alias("y2"),
    )


def latest_per(detections: DataFrame, keys, payload) -> DataFrame:
    """Newest report per key by (detected_at, received_at, detection_id).

    Implemented as ``max`` over an ordering struct: partial aggregation runs
    before the shuffle, so hot keys are combined map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [c for c in LATEST_ORDER]
    extra = [c for c in payload if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + extra]).alias("r")
    return detections.groupBy(*keys).agg(F.max(packed).alias("r")).select(
        *keys, *[F.col("r")[c].alias(c) for c in order + extra]
    )


def merge_latest(detections: DataFrame, min_neighbors: int = DEFAULT_MIN_NEIGHBORS, eps: float = DEFAULT_EPS):
    """The face index: per origin its latest report and that report's merged faces.

    Duplicated rows need no removal here: taking a maximum is idempotent.
    """
    latest = latest_per(detections, "origin", ["run_id", "camera", "faces"])
    return latest.select(
        "origin",
        "detection_id",
        "run_id",
        "camera",
        "detected_at",
        as_boxes(grouped("faces", min_neighbors, eps)).alias("faces"),
    )


def faces_count(faces_col, min_neighbors=DEFAULT_MIN_NEIGHBORS, eps: float = DEFAULT_EPS):
    return F.size(grouped(faces_col, min_neighbors, eps)).cast("int")


def raw_hit_count(faces_col="faces"):
    return F.coalesce(F.size(F.col(faces_col)), F.lit(0)).cast("long")


def clip_boxes(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Raw boxes of reports on valid images, clipped to the image bounds."""
    from vistaspark.functions.columns import valid_image

    sizes = images.filter(valid_image("image")).select(
        F.col("image.origin").alias("origin"),
        F.col("image.width").alias("img_w"),
        F.col("image.height").alias("img_h"),
    )
    reports = distinct_reports(detections, "origin", "faces").join(sizes, "origin")
    b = F.col("b")
    boxes = reports.select("detection_id", "img_w", "img_h", F.posexplode("faces").alias("pos", "b")).filter(
        b["x"].isNotNull() & b["y"].isNotNull() & b["width"].isNotNull() & b["height"].isNotNull()
    )
    x1 = F.greatest(b["x"], F.lit(0))
    y1 = F.greatest(b["y"], F.lit(0))
    x2 = F.least(b["x"] + b["width"], F.col("img_w"))
    y2 = F.least(b["y"] + b["height"], F.col("img_h"))
    return (
        boxes.select(
            "detection_id",
            F.col("pos").cast("int").alias("pos"),
            x1.alias("x1"),
            y1.alias("y1"),
            x2.alias("x2"),
            y2.alias("y2"),
            b.alias("b"),
        )
        .filter((F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")))
        .select(
            "detection_id",
            "pos",
            F.col("x1").alias("x"),
            F.col("y1").alias("y"),
            (F.col("x2") - F.col("x1")).alias("width"),
            (F.col("y2") - F.col("y1")).alias("height"),
            (
                (F.col("x1") != b["x"])
                | (F.col("y1") != b["y"])
                | (F.col("x2") != b["x"] + b["width"])
                | (F.col("y2") != b["y"] + b["height"])
            ).alias("clipped"),
        )
    )


def stale_entries(detections: DataFrame, runs: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Face-index entries older than the newest run seen on their camera.

    An origin's camera is the one named in its path, else the one its latest
    report names. A camera's newest run is the run with the latest start
    (ties by greater run_id) among the runs that reported on it. An entry is
    stale when its run started strictly earlier: the image awaits re-scoring
    with the newer run's settings. Entries whose run is not in ``runs``
    cannot be dated and are left out.

    Scale: the per-camera table has one row per camera; it is joined to the
    index with a size check (broadcast when small), so the hot camera's
    entries are never gathered into one task. Reports are reduced to
    distinct (camera, run) pairs map-side before any shuffle.
    """
    from vistaspark.functions.columns import frame_camera
    from vistaspark.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_checked

    camera = F.coalesce(frame_camera("origin"), F.col("camera"))
    starts = runs.select("run_id", "started_at")
    pairs = detections.select(camera.alias("camera"), "run_id").filter(F.col("camera").isNotNull()).distinct()
    newest = (
        pairs.join(starts, "run_id")
        .groupBy("camera")
        .agg(F.max(F.struct("started_at", "run_id")).alias("n"))
        .select("camera", F.col("n")["run_id"].alias("newest_run_id"), F.col("n")["started_at"].alias("newest_started_at"))
    )
    entries = latest_per(detections, "origin", ["run_id", "camera"]).select(
        "origin", camera.alias("camera"), "run_id", "detected_at"
    )
    dated = entries.join(starts, "run_id")
    joined = join_checked(dated, newest, "camera", max_rows=max_broadcast_rows or DEFAULT_MAX_BROADCAST_ROWS)
    return joined.filter(F.col("started_at") < F.col("newest_started_at")).select(
        "origin", "camera", "run_id", "started_at", "detected_at", "newest_run_id", "newest_started_at"
    )
