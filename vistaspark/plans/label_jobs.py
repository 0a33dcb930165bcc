"""Jobs comparing detections with hand labels, and label hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.functions.columns import BOX_FIELDS, frame_camera, valid_image
from vistaspark.operators import labels as lab
from vistaspark.operators.clusters import overlapping_box_pairs
from vistaspark.sources.tables import read_table, work_dir


def _annotations(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def _clean(spark, data_dir) -> DataFrame:
    return lab.clean_annotations(_annotations(spark, data_dir))


def clean_annotations(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Normalized, de-duplicated labels with usable boxes, one per annotation_id.

    The rows set aside (unknown label, missing or non-positive box) are
    written as a Parquet table to ``quarantine_dir``, by default a fresh
    folder under the session's checkpoint folder, so they can be reviewed
    and fixed; the clean rows are returned.
    """
    annotations = _annotations(spark, data_dir)
    target = quarantine_dir or work_dir(spark, "annotation_quarantine")
    lab.quarantined_annotations(annotations).write.mode("errorifexists").parquet(target)
    return lab.clean_annotations(annotations)


def annotation_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose origin names no image in the image table (exact match)."""
    images = read_table(spark, data_dir, "images").select(F.col("image.origin").alias("origin"))
    a = _annotations(spark, data_dir).select("annotation_id", "origin", "label").dropDuplicates(["annotation_id"])
    return a.join(images, "origin", "left_anti").select("annotation_id", "origin", "label")


def unlabelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images with no usable label of any kind."""
    images = read_table(spark, data_dir, "images").filter(valid_image("image")).select(
        F.col("image.origin").alias("origin")
    )
    labelled = _clean(spark, data_dir).select("origin")
    return images.join(labelled, "origin", "left_anti").select("origin", frame_camera("origin").alias("camera"))


def _pairs(spark, data_dir) -> DataFrame:
    runs = read_table(spark, data_dir, "detector_runs")
    preds = lab.latest_run_predictions(read_table(spark, data_dir, "detections"), runs, _annotations(spark, data_dir))
    truth = lab.truth_boxes(_clean(spark, data_dir))
    return lab.match_to_labels(preds, truth)


def match_detections_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and labelled image: matched, false and missed faces of the latest report."""
    return _pairs(spark, data_dir).select(
        "run_id", "origin", F.col("tp").cast("int"), F.col("fp").cast("int"), F.col("fn").cast("int")
    )


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each run over its labelled images."""
    sums = _pairs(spark, data_dir).groupBy("run_id").agg(
        F.sum("tp").cast("long").alias("tp"), F.sum("fp").cast("long").alias("fp"), F.sum("fn").cast("long").alias("fn")
    )
    return lab.scores(sums).select("run_id", "tp", "fp", "fn", "precision", "recall", "f1")


def _latest_and_truth(spark, data_dir):
    runs = read_table(spark, data_dir, "detector_runs")
    preds = lab.latest_run_predictions(read_table(spark, data_dir, "detections"), runs, _annotations(spark, data_dir))
    return preds, lab.truth_boxes(_clean(spark, data_dir))


def missed_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled faces that a run's latest report on the image did not find.

    These are the hard positives of each run: one row per (run_id, origin)
    and true face box left unmatched by the matching of ``evaluate_runs``,
    so a run's row count equals its fn.
    """
    preds, truth = _latest_and_truth(spark, data_dir)
    faces = lab.truth_outcomes(preds, truth)
    return faces.filter(~F.col("matched")).select("run_id", "origin", *BOX_FIELDS)


def false_positive_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged boxes of a run's latest report that match no labelled face.

    These are the hard negatives of each run on labelled images, the
    windows to add to a model's negative training set. A run's row count
    equals its fp in ``evaluate_runs``.
    """
    preds, truth = _latest_and_truth(spark, data_dir)
    boxes = lab.prediction_outcomes(preds, truth)
    return boxes.filter(~F.col("matched")).select("run_id", "origin", *BOX_FIELDS)


def evaluate_runs_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each run on each camera's labelled images.

    The camera is the folder after the frames root in the image's origin.
    Summed over cameras, tp, fp and fn equal the run's ``evaluate_runs``
    totals (images outside the frames root form the null camera).
    """
    sums = (
        _pairs(spark, data_dir)
        .withColumn("camera", frame_camera("origin"))
        .groupBy("run_id", "camera")
        .agg(
            F.sum("tp").cast("long").alias("tp"),
            F.sum("fp").cast("long").alias("fp"),
            F.sum("fn").cast("long").alias("fn"),
        )
    )
    return lab.scores(sums).select("run_id", "camera", "tp", "fp", "fn", "precision", "recall", "f1")


def detection_recall_by_face_size(spark: SparkSession, data_dir: str, bucket_width: int = 8) -> DataFrame:
    """Per run and labelled face width bucket: faces, faces found and recall.

    Uses the same latest-report-per-image matching as ``evaluate_runs``, so
    over all buckets of a run ``n_found`` sums to its tp and ``n_faces`` to
    tp + fn. Buckets are [width_from, width_to) of ``bucket_width`` pixels;
    a model that misses small or large faces shows it here.
    """
    preds, truth = _latest_and_truth(spark, data_dir)
    faces = lab.truth_outcomes(preds, truth)
    start = (F.floor(F.col("width") / bucket_width) * bucket_width).cast("int")
    counts = faces.groupBy("run_id", start.alias("width_from")).agg(
        F.count("*").alias("n_faces"), F.count(F.when(F.col("matched"), 1)).alias("n_found")
    )
    return counts.select(
        "run_id",
        "width_from",
        (F.col("width_from") + bucket_width).alias("width_to"),
        "n_faces",
        "n_found",
        (F.col("n_found") / F.col("n_faces")).alias("recall"),
    )


def best_run_per_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the run with the greatest F1 (ties by smaller run_id)."""
    runs = read_table(spark, data_dir, "detector_runs").select("run_id", "cascade_id", "scale_factor", "min_neighbors")
    ev = evaluate_runs(spark, data_dir).filter(F.col("f1").isNotNull()).join(runs, "run_id")
    best = ev.groupBy("cascade_id").agg(
        F.max(F.struct(F.col("f1"), (-F.col("run_id")).alias("neg"), "run_id", "scale_factor", "min_neighbors")).alias("b")
    )
    return best.select(
        "cascade_id",
        F.col("b")["run_id"].alias("run_id"),
        F.col("b")["scale_factor"].alias("scale_factor"),
        F.col("b")["min_neighbors"].alias("min_neighbors"),
        F.col("b")["f1"].alias("f1"),
    )


def calibrate_min_neighbors(spark: SparkSession, data_dir: str, candidates: int = 7) -> DataFrame:
    """Per model, the grouping threshold m in 0..6 whose merged faces best match the labels."""
    runs = read_table(spark, data_dir, "detector_runs")
    preds = lab.latest_run_predictions(read_table(spark, data_dir, "detections"), runs, _annotations(spark, data_dir)).drop("min_neighbors")
    truth = lab.truth_boxes(_clean(spark, data_dir))
    matched = lab.match_counts_by_threshold(preds, truth, range(candidates))
    sums = matched.groupBy("cascade_id", "m").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")
    )
    scored = lab.scores(sums)
    best = scored.groupBy("cascade_id").agg(
        F.max(
            F.struct(
                F.col("f1").isNotNull().alias("has_f1"),
                F.coalesce(F.col("f1"), F.lit(-1.0)).alias("f1_key"),
                (-F.col("m")).alias("neg_m"),
                "m",
                "precision",
                "recall",
                "f1",
            )
        ).alias("b")
    )
    return best.select(
        "cascade_id",
        F.col("b")["m"].cast("int").alias("min_neighbors"),
        F.col("b")["precision"].alias("precision"),
        F.col("b")["recall"].alias("recall"),
        F.col("b")["f1"].alias("f1"),
    )


def duplicate_face_labels(spark: SparkSession, data_dir: str, min_iou: float = 0.8) -> DataFrame:
    """Pairs of face labels on the same image with IoU >= 0.8 under different ids."""
    faces = _clean(spark, data_dir).filter(F.col("label") == "face")
    pairs = overlapping_box_pairs(faces, "origin", "annotation_id", min_iou)
    who = faces.select("annotation_id", "annotator")
    return (
        pairs.join(who.withColumnRenamed("annotation_id", "id_a").withColumnRenamed("annotator", "ann_a"), "id_a")
        .join(who.withColumnRenamed("annotation_id", "id_b").withColumnRenamed("annotator", "ann_b"), "id_b")
        .select("id_a", "id_b", "origin", "iou", F.col("ann_a").eqNullSafe(F.col("ann_b")).alias("same_annotator"))
    )


def annotator_agreement(spark: SparkSession, data_dir: str, min_iou: float = 0.5) -> DataFrame:
    """Per ordered pair of annotators, how often the second also labelled the first one's faces.

    Shared images are the images both annotators gave any usable label.
    faces_a counts annotator_a's face labels on those images; agreed counts
    the ones that annotator_b also labelled as a face with IoU >= 0.5;
    agreement = agreed / faces_a. A low share singles out a labeller (or a
    pair) whose labels need review.

    No pairs are formed per image: images are grouped by their (sorted) set
    of annotators, and annotator pairs are expanded once per distinct set,
    a table bounded by the annotators, not by the images. Face pairs come
    from the geometric grid join of ``overlapping_box_pairs``.
    """
    clean = _clean(spark, data_dir).filter(F.col("annotator").isNotNull())
    per_image = clean.groupBy("origin", "annotator").agg(
        F.count(F.when(F.col("label") == "face", 1)).alias("n_faces")
    )
    teams = per_image.groupBy("origin").agg(F.array_sort(F.collect_set("annotator")).alias("team"))
    by_team = (
        per_image.join(teams, "origin")
        .groupBy("team", "annotator")
        .agg(F.count(F.lit(1)).alias("images"), F.sum("n_faces").alias("faces"))
    )
    totals = (
        by_team.select(
            F.col("annotator").alias("annotator_a"), "images", "faces", F.explode("team").alias("annotator_b")
        )
        .filter(F.col("annotator_a") != F.col("annotator_b"))
        .groupBy("annotator_a", "annotator_b")
        .agg(F.sum("images").alias("shared_images"), F.sum("faces").alias("faces_a"))
    )
    faces = clean.filter(F.col("label") == "face")
    pairs = overlapping_box_pairs(faces, "origin", "annotation_id", min_iou)
    who = faces.select("annotation_id", "annotator")
    linked = (
        pairs.join(who.withColumnRenamed("annotation_id", "id_a").withColumnRenamed("annotator", "ann_a"), "id_a")
        .join(who.withColumnRenamed("annotation_id", "id_b").withColumnRenamed("annotator", "ann_b"), "id_b")
        .filter(F.col("ann_a") != F.col("ann_b"))
    )
    found = linked.select(
        F.col("id_a").alias("face"), F.col("ann_a").alias("annotator_a"), F.col("ann_b").alias("annotator_b")
    ).unionByName(
        linked.select(F.col("id_b").alias("face"), F.col("ann_b").alias("annotator_a"), F.col("ann_a").alias("annotator_b"))
    )
    agreed = found.distinct().groupBy("annotator_a", "annotator_b").agg(F.count(F.lit(1)).alias("agreed"))
    out = totals.join(agreed, ["annotator_a", "annotator_b"], "left").withColumn(
        "agreed", F.coalesce(F.col("agreed"), F.lit(0)).cast("long")
    )
    return out.select(
        "annotator_a",
        "annotator_b",
        F.col("shared_images").cast("long").alias("shared_images"),
        F.col("faces_a").cast("long").alias("faces_a"),
        "agreed",
        F.when(F.col("faces_a") > 0, F.col("agreed") / F.col("faces_a")).alias("agreement"),
    )


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images where a model's newer run matched fewer faces than its previous run.

    For each model and labelled image, the runs with a report on the image
    are ordered by (started_at, run_id); every run is compared with the run
    just before it, using the matching of ``evaluate_runs``. A row means the
    newer run's settings lost a face the previous run had found there.

    The predecessor comes from ``next_in_group`` on (cascade_id, origin), so
    an image scored by very many runs is split over many tasks, not gathered
    into one window partition.
    """
    from vistaspark.operators.ordered import next_in_group

    starts = read_table(spark, data_dir, "detector_runs").select("run_id", "started_at")
    scored = _pairs(spark, data_dir).join(starts, "run_id").select(
        F.struct("cascade_id", "origin").alias("g"),
        "started_at",
        "run_id",
        F.struct("run_id", "tp", (F.col("tp") + F.col("fn")).alias("n_faces")).alias("v"),
    )
    paired = next_in_group(scored, "g", ["started_at", "run_id"], "v", "nxt")
    return paired.filter(F.col("nxt")["tp"] < F.col("v")["tp"]).select(
        F.col("g")["cascade_id"].alias("cascade_id"),
        F.col("g")["origin"].alias("origin"),
        F.col("v")["run_id"].alias("previous_run_id"),
        F.col("nxt")["run_id"].alias("run_id"),
        F.col("v")["tp"].cast("int").alias("previous_tp"),
        F.col("nxt")["tp"].cast("int").alias("tp"),
        F.col("v")["n_faces"].cast("int").alias("n_faces"),
    )


def hard_negative_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gray pixels of every false-positive box, cut from its image: negative training windows.

    Boxes come from ``false_positive_boxes`` and are clipped to the image;
    boxes wholly outside it, and boxes on images missing from the image
    table or invalid, give no row. The boxes are brought to the images, so
    only cut-out pixels leave the task that reads an image.
    """
    from vistaspark.functions import udfs
    from vistaspark.operators import images as ops
    from vistaspark.operators.side_rows import with_side_rows

    boxes = false_positive_boxes(spark, data_dir).select("origin", "run_id", *BOX_FIELDS)
    found = with_side_rows(ops.valid_images(read_table(spark, data_dir, "images")), boxes, "boxes")
    return found.where(F.size("boxes") > 0).select("image", "boxes").mapInArrow(udfs.gray_crops, udfs.CROPS)
