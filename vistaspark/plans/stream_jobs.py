"""Streaming jobs run over the tables as file streams, returning their final tables.

Each job reads ``<data_dir>/<table>.parquet`` as a Parquet file stream,
keeps its checkpoint and output under a fresh folder of the session's
checkpoint folder, processes everything available, and returns what it
wrote. Pointed at a folder that keeps receiving files, the same functions
in ``vistaspark.streaming.jobs`` resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistaspark.sources.tables import read_table, work_dir
from vistaspark.streaming import jobs as sj
from vistaspark.streaming.face_index import FaceIndex


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return sj.stream_source(spark, sj.table_glob(data_dir, name), schema, max_files)


def stream_dedupe_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports appended once each by a streaming de-duplication."""
    root = work_dir(spark, "stream_dedupe")
    table = sj.stream_dedupe_detections(_stream(spark, data_dir, "detections"), root + "/table", root + "/checkpoint")
    return table.rows(spark).drop("load")


def stream_merge_latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The face index kept current by merging each micro-batch of reports."""
    root = work_dir(spark, "stream_index")
    index = FaceIndex(root + "/index")
    sj.stream_merge_latest_detections(_stream(spark, data_dir, "detections"), index, root + "/checkpoint")
    return index.read(spark)


def stream_faces_per_camera_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and merged faces per camera in 10-minute windows, very late reports dropped."""
    root = work_dir(spark, "stream_windows")
    table = sj.stream_faces_per_camera_window(_stream(spark, data_dir, "detections"), root + "/counted", root + "/checkpoint")
    return sj.window_counts(table.rows(spark))


def ingest_images_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image table built by streaming the folder listing into it."""
    root = work_dir(spark, "stream_ingest")
    table = sj.ingest_images_stream(_stream(spark, data_dir, "image_files"), root + "/table", root + "/checkpoint")
    return table.read().select("path", "camera", "height", "width", "nChannels", "mode", "data")


def annotate_faces_stream(spark: SparkSession, data_dir: str, cascade_id: int = 12) -> DataFrame:
    """The annotate job over the folder listing as a stream; one row of counts."""
    root = work_dir(spark, "stream_annotate")
    return sj.annotate_faces_stream(
        _stream(spark, data_dir, "image_files"),
        read_table(spark, data_dir, "cascades"),
        root + "/out",
        root + "/state",
        root + "/checkpoint",
        cascade_id,
    )
