"""Jobs over detection reports (``detections``), runs and models.

Reports arrive more than once; copies share a detection_id. Every job that
counts reports first keeps one row per detection_id on a narrow projection,
so the de-duplicating shuffle moves only the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.functions.boxes import DEFAULT_EPS
from vistaspark.functions.columns import BOX_FIELDS, frame_camera, valid_image
from vistaspark.operators import detections as det
from vistaspark.operators.stats import gap_sessions, nearest_rank_percentiles
from vistaspark.sources.tables import materialize, read_table, work_dir


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _image_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images").select(F.col("image.origin").alias("origin"))


def dedupe_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report once, all columns unchanged."""
    return det.dedupe_detections(_detections(spark, data_dir))


def group_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged boxes of each distinct report (eps 0.2, min_neighbors 3) with hit counts."""
    return det.group_boxes(_detections(spark, data_dir))


def explode_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw box of each distinct report, with both corners."""
    return det.explode_faces(_detections(spark, data_dir))


def merge_latest_detections(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """The face index: each origin's latest report and its merged faces.

    The reports are merged into the index table at ``index_dir`` (a fresh
    folder under the session's checkpoint folder by default), keyed by
    origin: a newer report replaces an older one, and merging the same
    reports again changes nothing. Returns the table with merged faces.
    """
    from vistaspark.streaming.face_index import FaceIndex

    index = FaceIndex(index_dir or work_dir(spark, "face_index"))
    index.merge(_detections(spark, data_dir))
    return index.read(spark)


def face_index_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-04-14T15:00:00Z") -> DataFrame:
    """The face index as an export at the time ``as_of`` held it.

    Only reports received by then count, whenever their images were scored: a report that
    arrived later could not be in the export.
    """
    reports = _detections(spark, data_dir)
    return det.merge_latest(reports.where(F.col("received_at") <= F.lit(as_of).cast("timestamp")))


def clip_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw boxes of reports on valid images, clipped to the image; empty ones dropped."""
    return det.clip_boxes(_detections(spark, data_dir), read_table(spark, data_dir, "images"))


def faces_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image: validity, reports that scored it and faces in its latest report."""
    d = _detections(spark, data_dir)
    n_reports = d.groupBy("origin").agg(F.countDistinct("detection_id").alias("n_reports"))
    latest = det.merge_latest(d).select("origin", F.size("faces").cast("int").alias("n_faces"))
    images = read_table(spark, data_dir, "images").select(
        F.col("image.origin").alias("origin"), valid_image("image").alias("valid")
    )
    return (
        images.join(n_reports, "origin", "left")
        .join(latest, "origin", "left")
        .select(
            "origin",
            "valid",
            F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"),
            F.when(F.col("n_reports").isNotNull(), F.col("n_faces")).alias("n_faces"),
        )
    )


def face_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many origins have 0, 1, 2, ... merged faces in their latest report."""
    index = det.merge_latest(_detections(spark, data_dir))
    return (
        index.select(F.size("faces").cast("int").alias("n_faces"))
        .groupBy("n_faces")
        .agg(F.count(F.lit(1)).alias("n_origins"))
    )


def _report_faces(spark, data_dir, *extra) -> DataFrame:
    """Distinct reports with raw and merged face counts."""
    reports = det.distinct_reports(_detections(spark, data_dir), "faces", *extra)
    return reports.select(
        *extra,
        "detection_id",
        det.raw_hit_count("faces").alias("raw_hits"),
        det.faces_count("faces").cast("long").alias("merged"),
    )


def faces_per_camera_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per camera: reports, distinct images, raw hits and merged faces."""
    r = _report_faces(spark, data_dir, "camera", "origin", "detected_at")
    return (
        r.withColumn("day", F.to_date("detected_at"))
        .groupBy("camera", "day")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.countDistinct("origin").alias("n_origins"),
            F.sum("raw_hits").alias("n_raw_hits"),
            F.sum("merged").alias("n_faces"),
        )
    )


def top_cameras_by_faces(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The cameras with the most merged faces (ties by name), ranked from 1.

    Totals per camera are one row each; the ranking window runs over that
    small table, not over reports.
    """
    from pyspark.sql import Window

    r = _report_faces(spark, data_dir, "camera").filter(F.col("camera").isNotNull())
    totals = r.groupBy("camera").agg(F.sum("merged").alias("n_faces"))
    w = Window.orderBy(F.col("n_faces").desc(), F.col("camera").asc())
    return (
        totals.orderBy(F.col("n_faces").desc(), F.col("camera").asc())
        .limit(top)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "camera", "n_faces")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: settings, reports, images, raw hits and faces under its own min_neighbors."""
    runs = read_table(spark, data_dir, "detector_runs").select("run_id", "cascade_id", "min_neighbors")
    reports = det.distinct_reports(_detections(spark, data_dir), "run_id", "origin", "faces")
    with_m = reports.join(runs.select("run_id", "min_neighbors"), "run_id")
    per = with_m.select(
        "run_id",
        "origin",
        det.raw_hit_count("faces").alias("raw_hits"),
        F.when(
            F.col("min_neighbors").isNotNull(), F.size(det.grouped("faces", F.col("min_neighbors"), DEFAULT_EPS))
        ).alias("merged"),
    )
    agg = per.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("origin").alias("n_origins"),
        F.sum("raw_hits").alias("n_raw_hits"),
        F.sum("merged").cast("long").alias("n_faces"),
    )
    return runs.join(agg, "run_id", "left").select(
        "run_id",
        "cascade_id",
        "min_neighbors",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_reports", "n_origins", "n_raw_hits", "n_faces")],
    )


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: arrival latency percentiles (nearest rank), maximum and late reports."""
    reports = det.distinct_reports(_detections(spark, data_dir), "camera", "detected_at", "received_at").filter(
        F.col("camera").isNotNull()
    )
    lat = reports.select(
        "camera", (F.unix_micros("received_at") - F.unix_micros("detected_at")).alias("lat_us")
    )
    pct = nearest_rank_percentiles(lat, ["camera"], "lat_us", {"p50": 50, "p95": 95})
    other = lat.groupBy("camera").agg(
        F.max("lat_us").alias("max_us"), F.count(F.when(F.col("lat_us") > 3600 * 1_000_000, 1)).alias("n_late")
    )
    return pct.join(other, "camera").select(
        "camera",
        F.col("n").alias("n_reports"),
        (F.col("p50") / 1e6).alias("p50_s"),
        (F.col("p95") / 1e6).alias("p95_s"),
        (F.col("max_us") / 1e6).alias("max_s"),
        "n_late",
    )


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins whose runs disagree on the number of merged faces (latest report per run)."""
    latest = det.latest_per(_detections(spark, data_dir), ["origin", "run_id"], ["faces"])
    counts = latest.select("origin", "run_id", det.faces_count("faces").alias("n"))
    return (
        counts.groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("n").alias("min_faces"),
            F.max("n").alias("max_faces"),
            F.array_sort(F.collect_list("run_id")).alias("runs"),
        )
        .filter((F.col("n_runs") >= 2) & (F.col("min_faces") != F.col("max_faces")))
    )


def camera_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per camera, split by quiet gaps of more than 30 minutes."""
    reports = det.distinct_reports(_detections(spark, data_dir), "camera", "origin", "detected_at").filter(
        F.col("camera").isNotNull()
    )
    s = gap_sessions(reports, "camera", "detected_at", gap_minutes * 60, distinct_col="origin")
    return s.select(
        "camera",
        "session_start",
        "session_end",
        F.col("n_events").alias("n_reports"),
        F.col("n_distinct").alias("n_origins"),
    )


def face_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged faces of the face index per camera in fixed width buckets."""
    index = det.merge_latest(_detections(spark, data_dir))
    w = F.col("f")["width"]
    bucket = (
        F.when(w < 16, "lt16").when(w < 24, "16_23").when(w < 32, "24_31").when(w < 48, "32_47").otherwise("ge48")
    )
    return (
        index.select("camera", F.explode("faces").alias("f"))
        .select("camera", bucket.alias("bucket"))
        .groupBy("camera", "bucket")
        .agg(F.count(F.lit(1)).alias("n_faces"))
    )


def face_index_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each origin's face result with its validity interval.

    The reports are merged into the history table at ``table_dir`` (a fresh
    folder under the session's checkpoint folder by default); merging closes
    the version that was current for each origin with a newer report, and a
    table fed the same reports in any batches and order ends up the same.
    Returns the table's rows.
    """
    from vistaspark.operators.history import HISTORY_COLUMNS, merge_history
    from vistaspark.streaming.snapshots import SnapshotTable

    table = SnapshotTable(table_dir or work_dir(spark, "face_history"))
    batch_id = table.next_batch_id()
    table.commit(merge_history(table.current(spark), _detections(spark, data_dir)), batch_id)
    return table.current(spark).select(*HISTORY_COLUMNS)


def stale_face_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins whose face-index result predates the newest run on their camera: the re-scoring backlog."""
    return det.stale_entries(_detections(spark, data_dir), read_table(spark, data_dir, "detector_runs"))


def reports_per_host_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, reports and raw hits per worker host and UTC day."""
    runs = read_table(spark, data_dir, "detector_runs").select("run_id", "host")
    reports = det.distinct_reports(_detections(spark, data_dir), "run_id", "detected_at", "faces")
    return (
        reports.join(runs, "run_id")
        .select("host", F.to_date("detected_at").alias("day"), "run_id", det.raw_hit_count("faces").alias("hits"))
        .groupBy("host", "day")
        .agg(
            F.countDistinct("run_id").alias("n_runs"),
            F.count(F.lit(1)).alias("n_reports"),
            F.sum("hits").alias("n_raw_hits"),
        )
    )


def detections_without_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports about origins missing from the image table, per camera."""
    reports = det.distinct_reports(_detections(spark, data_dir), "camera", "origin")
    missing = reports.join(_image_origins(spark, data_dir), "origin", "left_anti")
    return missing.groupBy("camera").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("origin").alias("n_origins")
    )


def images_without_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images that no run has scored yet: the next run's backlog."""
    images = read_table(spark, data_dir, "images").filter(valid_image("image")).select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
    )
    scored = _detections(spark, data_dir).select("origin")
    return images.join(scored, "origin", "left_anti").select(
        "origin", frame_camera("origin").alias("camera"), "height", "width"
    )


def approx_distinct_origins_per_camera(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct reports (exact) and distinct origins (HyperLogLog++) per camera."""
    reports = _detections(spark, data_dir).filter(F.col("camera").isNotNull())
    # Distinct rows first: beside an exact distinct count, every report would carry a sketch of its own.
    return reports.select("camera", "detection_id", "origin").distinct().groupBy("camera").agg(
        F.count("detection_id").alias("n_reports"),
        F.approx_count_distinct("origin", rsd).alias("approx_origins"),
    )


def approx_box_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of raw box widths per camera.

    Widths are counted per (camera, width) first, so the quantile step works
    on a table bounded by the number of distinct widths, however many boxes
    a camera holds; the result is exact, well within the requested tolerance.
    """
    reports = det.distinct_reports(_detections(spark, data_dir), "camera", "faces").filter(
        F.col("camera").isNotNull()
    )
    widths = (
        reports.select("camera", F.explode("faces").alias("b"))
        .select("camera", F.col("b")["width"].cast("long").alias("w"))
        .filter(F.col("w").isNotNull())
    )
    q = nearest_rank_percentiles(widths, ["camera"], "w", {"p50": 50, "p90": 90}, coarse_bits=6)
    return q.select(
        "camera",
        F.col("n").alias("n_boxes"),
        F.col("p50").cast("int").alias("p50_width"),
        F.col("p90").cast("int").alias("p90_width"),
    )


def approx_heavy_origins(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Origins holding at least ``share`` of all distinct reports, with their counts.

    Counting per origin is a combinable aggregation; the total is one number
    summed from those counts on the driver.
    """
    reports = det.distinct_reports(_detections(spark, data_dir), "origin")
    per = reports.groupBy("origin").agg(F.count(F.lit(1)).alias("approx_reports"))
    total = per.agg(F.sum("approx_reports")).first()[0] or 0
    return per.filter(F.col("approx_reports") >= F.lit(float(total) * share)).select("origin", "approx_reports")


def consensus_boxes(spark: SparkSession, data_dir: str, eps: float = DEFAULT_EPS) -> DataFrame:
    """Consensus faces per image: clusters of raw boxes pooled over all its reports.

    Identical boxes are collapsed first (with their multiplicity). Boxes are then clustered by
    ``cluster_boxes``, whatever their number, so no image's pool is gathered into one task.
    """
    from vistaspark.operators.clusters import cluster_boxes

    reports = det.distinct_reports(_detections(spark, data_dir), "origin", "faces")
    b = F.col("b")
    occ = (
        reports.select("detection_id", "origin", F.explode("faces").alias("b"))
        .select("detection_id", "origin", *[b[c].alias(c) for c in BOX_FIELDS])
        .filter(
            F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("width").isNotNull()
            & F.col("height").isNotNull() & (F.col("width") > 0) & (F.col("height") > 0)
        )
    )
    distinct_boxes = occ.groupBy("origin", *BOX_FIELDS).agg(F.count(F.lit(1)).alias("mult"))
    # Ids are assigned inside the checkpoint, so each distinct box keeps the
    # one id written for it; they are unique (partition index, row index).
    nodes = materialize(distinct_boxes.withColumn("node", F.monotonically_increasing_id()))
    labels = cluster_boxes(nodes, "origin", "node", eps)
    members = occ.join(labels.select("origin", *BOX_FIELDS, "label"), ["origin", *BOX_FIELDS])
    agg = members.groupBy("origin", "label").agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.countDistinct("detection_id").alias("n_reports"),
        *[F.sum(c).alias("s_" + c) for c in BOX_FIELDS],
    )
    inv = (F.lit(1.0) / F.col("n_boxes")).cast("float")
    return agg.filter(F.col("n_reports") >= 2).select(
        "origin",
        *[F.bround(F.col("s_" + c).cast("float") * inv, 0).cast("int").alias(c) for c in BOX_FIELDS],
        "n_boxes",
        "n_reports",
    )
