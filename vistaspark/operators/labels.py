"""Hand labels (``annotations``) and scoring of detections against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.functions import udfs
from vistaspark.functions.boxes import DEFAULT_EPS
from vistaspark.functions.columns import BOX_FIELDS
from vistaspark.operators import detections as det

LABELS = ("face", "not_face", "ignore")
ANNOTATION_COLUMNS = ("annotation_id", "origin", "x", "y", "width", "height", "label", "annotator", "created_at")


def _normalized(annotations: DataFrame) -> DataFrame:
    label = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    return annotations.withColumn("label", label)


def _usable(c=None):
    return (
        F.col("label").isin(*LABELS)
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & F.col("width").isNotNull()
        & F.col("height").isNotNull()
        & (F.col("width") > 0)
        & (F.col("height") > 0)
    )


def _one_per_id(rows: DataFrame) -> DataFrame:
    """One row per annotation_id: repeated rows collapse, and should two rows
    ever share an id with different contents, the greatest one is kept, so
    the choice does not depend on task order. A single aggregation with
    map-side combining."""
    rest = [c for c in ANNOTATION_COLUMNS if c != "annotation_id"]
    picked = rows.groupBy("annotation_id").agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_r"))
    return picked.select("annotation_id", *[F.col("_r")[c].alias(c) for c in rest])


def clean_annotations(annotations: DataFrame) -> DataFrame:
    """Distinct rows with normalized labels, one per annotation_id, usable boxes only."""
    return _one_per_id(_normalized(annotations).filter(_usable()))


def quarantined_annotations(annotations: DataFrame) -> DataFrame:
    """Rows set aside by ``clean_annotations``: unknown label or unusable box."""
    return _one_per_id(_normalized(annotations).filter(~F.coalesce(_usable(), F.lit(False))))


def truth_boxes(clean: DataFrame) -> DataFrame:
    """Per labelled origin, the distinct boxes labelled 'face' (possibly empty)."""
    faces = (
        clean.filter(F.col("label") == "face")
        .select("origin", *BOX_FIELDS)
        .distinct()
        .groupBy("origin")
        .agg(F.collect_list(F.struct(*[F.col(c).cast("int").alias(c) for c in BOX_FIELDS])).alias("truth"))
    )
    evaluated = clean.select("origin").distinct()
    return evaluated.join(faces, "origin", "left").select(
        "origin", F.coalesce(F.col("truth"), F.array().cast("array<struct<x:int,y:int,width:int,height:int>>")).alias("truth")
    )


def latest_run_predictions(detections: DataFrame, runs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Latest report per (run_id, origin) with the run's cascade and min_neighbors.

    Reports on origins that ``labelled`` lacks are left out before any are sorted or shuffled.
    """
    reports = detections.join(labelled.select("origin"), "origin", "left_semi")
    latest = det.latest_per(reports, ["run_id", "origin"], ["faces"])
    return latest.join(runs.select("run_id", "cascade_id", "min_neighbors"), "run_id")


def _merged_predictions(min_neighbors_col: str):
    return det.as_boxes(det.grouped("faces", F.col(min_neighbors_col), DEFAULT_EPS))


def _outcomes(predictions: DataFrame, truth: DataFrame, flagged, min_neighbors_col: str) -> DataFrame:
    joined = predictions.join(truth, "origin")
    keep = [c for c in joined.columns if c not in ("faces", "truth")]
    exploded = joined.select(
        *keep, F.explode(flagged(_merged_predictions(min_neighbors_col), F.col("truth"))).alias("_t")
    )
    return exploded.select(*keep, *[F.col("_t")[n].alias(n) for n in (*BOX_FIELDS, "matched")])


def truth_outcomes(predictions: DataFrame, truth: DataFrame, min_neighbors_col: str = "min_neighbors") -> DataFrame:
    """One row per true face of each prediction row whose origin is labelled.

    Same matching as ``match_to_labels``; ``matched`` tells whether a merged
    box took the face. Columns: the prediction's columns except ``faces``,
    then x, y, width, height, matched.
    """
    return _outcomes(predictions, truth, udfs.truth_matches, min_neighbors_col)


def prediction_outcomes(
    predictions: DataFrame, truth: DataFrame, min_neighbors_col: str = "min_neighbors"
) -> DataFrame:
    """One row per merged box of each prediction row whose origin is labelled.

    Same matching as ``match_to_labels``; ``matched`` is false for a false
    positive. Columns as in ``truth_outcomes``.
    """
    return _outcomes(predictions, truth, udfs.prediction_matches, min_neighbors_col)


def match_to_labels(predictions: DataFrame, truth: DataFrame, min_neighbors_col: str = "min_neighbors") -> DataFrame:
    """tp, fp, fn per prediction row whose origin is labelled.

    Predictions are grouped with eps 0.2 and the row's min_neighbors, then each
    merged box (in (y, x, width, height) order) takes the unmatched truth box of
    greatest IoU when that IoU is at least 0.5.
    """
    merged = _merged_predictions(min_neighbors_col)
    joined = predictions.join(truth, "origin")
    m = udfs.match_counts(merged, F.col("truth"))
    return joined.withColumn("_match", m).select(
        *[c for c in joined.columns if c not in ("faces", "truth")],
        F.col("_match")["tp"].alias("tp"),
        F.col("_match")["fp"].alias("fp"),
        F.col("_match")["fn"].alias("fn"),
    )


def match_counts_by_threshold(predictions: DataFrame, truth: DataFrame, thresholds) -> DataFrame:
    """tp, fp, fn per labelled prediction row and grouping threshold m.

    Equivalent to ``match_to_labels`` with min_neighbors = m for every m in
    ``thresholds``, but each report's boxes are clustered once and every
    threshold reuses the clusters. Columns: the prediction's columns except
    ``faces``, then m, tp, fp, fn.
    """
    joined = predictions.join(truth, "origin")
    keep = [c for c in joined.columns if c not in ("faces", "truth")]
    ms = F.array(*[F.lit(int(m)) for m in thresholds])
    counted = udfs.match_counts_each(F.col("faces"), F.col("truth"), ms, F.lit(float(DEFAULT_EPS)))
    return joined.select(*keep, F.explode(counted).alias("_c")).select(
        *keep, *[F.col("_c")[n].alias(n) for n in ("m", "tp", "fp", "fn")]
    )


def scores(df: DataFrame) -> DataFrame:
    """precision, recall and f1 from summed tp, fp, fn columns."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None).cast("double")).when(p + r == 0, F.lit(0.0)).otherwise(
        2 * p * r / (p + r)
    )
    return df.withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1)
