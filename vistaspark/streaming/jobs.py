"""Structured Streaming jobs: ingest, annotate, de-duplicate and index reports.

Every job reads a file stream (a folder of Parquet files or of raw image
files), keeps its progress in a checkpoint folder so that a stopped job
resumes where it left off, and writes through ``foreachBatch`` steps that add one
load to a table; a replayed batch adds nothing. ``run_to_end`` drives a stream with the
available-now trigger, which is also how a scheduled job processes whatever
has arrived since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.operators import detect as dt
from vistaspark.operators import detections as det
from vistaspark.plans.pipeline import ImageTable, decoded_images, stage_annotated
from vistaspark.sources import image_files as io
from vistaspark.streaming.face_index import FaceIndex
from vistaspark.streaming.loads import LoadedTable, writer_of


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder (or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly ``<data_dir>/<name>.parquet``, usable as a stream path."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def run_to_end(writer, checkpoint: str):
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# -- de-duplication -----------------------------------------------------------

REPORTS = (
    "detection_id long, run_id long, origin string, camera string, detected_at timestamp, received_at timestamp, "
    "faces array<struct<x:int,y:int,width:int,height:int>>"
)


def add_new_reports(table: LoadedTable, batch: DataFrame, writer: str, number: int) -> None:
    """Store the rows of a batch whose detection_id the table lacks.

    Copies of a report agree in received_at, so only stored ids from the batch's span of it are read,
    however late or out of order the batch is.
    """
    if table.has(writer, number):
        return
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    same_time = F.col("received_at").between(first, last) | F.col("received_at").isNull()
    known = table.rows(batch.sparkSession).where(same_time).select("detection_id")
    table.add(batch.dropDuplicates(["detection_id"]).join(known, "detection_id", "left_anti"), writer, number)


def stream_dedupe_detections(reports: DataFrame, out_path: str, checkpoint: str) -> LoadedTable:
    """Append each distinct report once to a table, and return it."""
    table, writer = LoadedTable(out_path, REPORTS), writer_of(checkpoint)
    run_to_end(reports.writeStream.foreachBatch(lambda df, bid: add_new_reports(table, df, writer, bid)), checkpoint)
    return table


# -- face index ---------------------------------------------------------------


def stream_merge_latest_detections(reports: DataFrame, index: FaceIndex, checkpoint: str) -> None:
    """Merge each batch into the face index, which batch jobs and other streams may fill too."""
    writer = writer_of(checkpoint)
    run_to_end(reports.writeStream.foreachBatch(lambda df, bid: index.merge(df, writer, bid)), checkpoint)


# -- windowed counts ----------------------------------------------------------

COUNTED = "detection_id long, received_at timestamp, camera string, window_start timestamp, window_end timestamp, n_faces long"


def counted_reports(reports: DataFrame, lateness: str = "2 hours", window: str = "10 minutes") -> DataFrame:
    """The reports that count, each with its window of detected_at and its number of merged faces.

    Reports received more than ``lateness`` after detection, or without a camera, never count.
    """
    in_time = F.col("received_at") <= F.col("detected_at") + F.expr(f"INTERVAL {lateness}")
    placed = reports.where(F.col("camera").isNotNull() & in_time).withColumn("w", F.window("detected_at", window))
    return placed.select(
        "detection_id", "received_at", "camera", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        det.faces_count("faces").cast("long").alias("n_faces"),
    )


def window_counts(counted: DataFrame) -> DataFrame:
    """Reports and merged faces per camera and window, from distinct counted reports."""
    return counted.groupBy("camera", "window_start", "window_end").agg(
        F.count("*").alias("n_reports"), F.sum("n_faces").alias("n_faces")
    )


def final_window_counts(counted: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Only the windows that no report can change any more, if reports arrive in the order received."""
    newest = counted.agg(F.max("received_at")).first()[0]
    return window_counts(counted.where(F.col("window_end") <= F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {lateness}")))


def stream_faces_per_camera_window(reports: DataFrame, out_path: str, checkpoint: str) -> LoadedTable:
    """Keep the counted reports of a stream, each once, and return their table for the window counts.

    Files may arrive in any order: a report is late by its own times, never by those of others.
    """
    table, writer = LoadedTable(out_path, COUNTED), writer_of(checkpoint)
    run_to_end(
        reports.writeStream.foreachBatch(lambda df, bid: add_new_reports(table, counted_reports(df), writer, bid)),
        checkpoint,
    )
    return table


# -- image ingest and annotate ------------------------------------------------


def ingest_images_stream(files: DataFrame, table_root: str, checkpoint: str) -> ImageTable:
    """Add each batch of new files to the image table (by path, newest wins)."""
    table, writer = ImageTable(files.sparkSession, table_root), writer_of(checkpoint)
    run_to_end(files.writeStream.foreachBatch(lambda df, bid: table.upsert(df, writer, bid)), checkpoint)
    return table


ANNOTATED = "name string, modificationTime timestamp, path string, valid boolean, undecodable boolean"
FILE_ORDER = ["modificationTime", "path"]


def annotate_batch(batch: DataFrame, number: int, model, out_dir: str, seen: LoadedTable, writer: str) -> None:
    """Annotate one batch of files and keep one written file per target name.

    Each file is decoded once. Its image takes its place under its name only if no file of an earlier
    batch orders before it. ``seen`` has every visible file once; a batch is added after its images are
    in place, so a stopped batch is done again as a whole.
    """
    if seen.has(writer, number):
        return
    staged = stage_annotated(decoded_images(batch), model, out_dir, FILE_ORDER)
    earlier = seen.rows(batch.sparkSession).where("valid").groupBy("name").agg(F.min(F.struct(*FILE_ORDER)).alias("best"))
    io.commit_images(staged, out_dir, "name", FILE_ORDER, earlier)
    seen.add(staged.select("name", *FILE_ORDER, "valid", "undecodable"), writer, number)


def annotate_faces_stream(
    files: DataFrame, cascades: DataFrame, out_dir: str, state_root: str, checkpoint: str, cascade_id: int = 12
) -> DataFrame:
    """The annotate job on a file stream; returns the one-row running counts."""
    spark, writer = files.sparkSession, writer_of(checkpoint)
    model = dt.load_model(cascades, cascade_id)  # refuse an unusable model before the stream starts
    seen = LoadedTable(state_root + "/seen", ANNOTATED)
    run_to_end(
        files.writeStream.foreachBatch(lambda df, bid: annotate_batch(df, bid, model, out_dir, seen, writer)), checkpoint
    )
    files_once = seen.rows(spark).dropDuplicates(["path"])
    return files_once.agg(
        F.count_if("valid").alias("images_processed"),
        F.count_if("undecodable").alias("images_invalid"),
        F.countDistinct(F.when(F.col("valid"), F.col("name"))).alias("files_written"),
    ).withColumn("name_clashes", F.col("images_processed") - F.col("files_written"))
