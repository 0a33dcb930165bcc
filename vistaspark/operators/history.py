"""Versioned face results: one row per report with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.operators import detections as det
from vistaspark.operators.ordered import next_in_group


def face_history(detections: DataFrame) -> DataFrame:
    """Per distinct report: valid_from (its detected_at), valid_to (detected_at of
    the next report of the same origin by (detected_at, received_at,
    detection_id), null for the last), merged face count and is_current.

    The successor comes from ``next_in_group``, which splits an origin with
    very many reports over many tasks instead of one window partition.
    """
    reports = det.distinct_reports(detections, "origin", "detected_at", "received_at", "faces")
    order = ["detected_at", "received_at", "detection_id"]
    with_next = next_in_group(reports, "origin", order, "detected_at", "valid_to")
    return with_next.select(
        "origin",
        "detection_id",
        F.col("detected_at").alias("valid_from"),
        "valid_to",
        det.faces_count("faces").alias("n_faces"),
        F.col("valid_to").isNull().alias("is_current"),
    )


HISTORY_COLUMNS = ("origin", "detection_id", "valid_from", "valid_to", "n_faces", "is_current")
STORED_COLUMNS = HISTORY_COLUMNS + ("received_at",)
_ORDER = ["valid_from", "received_at", "detection_id"]


def merge_history(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The history table after merging a batch of reports into ``stored``.

    Reports already in the table (by detection_id) are skipped, so merging
    the same batch again changes nothing. Only origins with a new report are
    recomputed: their stored versions and the new ones are ordered again and
    each takes its successor's valid_from as valid_to, which closes the
    version that was current before. Other origins' rows are kept as they
    are. The table keeps received_at to order ties; ``STORED_COLUMNS`` lists
    its columns.
    """
    reports = det.distinct_reports(batch, "origin", "detected_at", "received_at", "faces")
    if stored is not None:
        reports = reports.join(stored.select("detection_id"), "detection_id", "left_anti")
    fresh = reports.select(
        "origin",
        "detection_id",
        F.col("detected_at").alias("valid_from"),
        "received_at",
        det.faces_count("faces").alias("n_faces"),
    )
    versions = fresh
    untouched = None
    if stored is not None:
        touched = fresh.select("origin").distinct()
        kept = stored.select("origin", "detection_id", "valid_from", "received_at", "n_faces")
        versions = fresh.unionByName(kept.join(touched, "origin"))
        untouched = stored.join(touched, "origin", "left_anti").select(*STORED_COLUMNS)
    ordered = next_in_group(versions, "origin", _ORDER, "valid_from", "valid_to")
    recomputed = ordered.withColumn("is_current", F.col("valid_to").isNull()).select(*STORED_COLUMNS)
    return recomputed if untouched is None else untouched.unionByName(recomputed)

