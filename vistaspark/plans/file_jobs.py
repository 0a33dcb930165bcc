"""Jobs over an ingest folder of raw image files and over image output files.

``image_files`` holds a binary-file listing (path, modificationTime, length,
content), the rows ``list_image_files`` returns for a real folder; every job
here accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.functions import udfs
from vistaspark.functions.columns import (
    decoded_origin_name,
    extension,
    ingest_camera,
    ingest_day,
    is_hidden_name,
    join_path,
    png_target_name,
    valid_image,
)
from vistaspark.operators import images as ops
from vistaspark.sources import image_files as io
from vistaspark.sources.tables import materialize, read_table, spread, work_dir

PNG_MAGIC = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])
BMP_MAGIC = b"BM"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def file_format(content="content"):
    """'png' or 'bmp' from the leading signature bytes; the name is ignored."""
    c = F.col(content)
    return F.when(F.substring(c, 1, 8) == F.lit(PNG_MAGIC), F.lit("png")).when(
        F.substring(c, 1, 2) == F.lit(BMP_MAGIC), F.lit("bmp")
    )


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every visible file of the folder tree into one image row per file."""
    decoded = io.decode_files(spread(_files(spark, data_dir)))
    return decoded.select("path", "origin", "height", "width", "nChannels", "mode", "data")


def file_decode_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every file: hidden, empty, decoded or undecodable, with its signature format.

    The report is checkpointed once (so files are decoded once), and its
    undecodable and empty files are written as a quarantine table (path,
    status, length, modificationTime) at ``quarantine_dir``, a fresh folder
    under the session's checkpoint folder by default.
    """
    files = spread(_files(spark, data_dir))
    decoded_mode = udfs.decode_file(F.col("path"), F.col("content"))["mode"]
    fmt = file_format()
    status = (
        F.when(is_hidden_name("path"), F.lit("hidden"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(decoded_mode == -1, F.lit("undecodable"))
        .otherwise(F.lit("decoded"))
    )
    ext = extension("path")
    report = materialize(
        files.select(
            "path",
            status.alias("status"),
            fmt.alias("format"),
            (fmt.isNotNull() & ~F.coalesce(ext == fmt, F.lit(False))).alias("extension_mismatch"),
            "length",
            "modificationTime",
        )
    )
    target = quarantine_dir or work_dir(spark, "file_quarantine")
    report.filter(F.col("status").isin("undecodable", "empty")).select(
        "path", "status", "length", "modificationTime"
    ).write.mode("errorifexists").parquet(target)
    return report.select("path", "status", "format", "extension_mismatch")


def _decodable(spark, data_dir) -> DataFrame:
    """Visible files that decode, narrow: path, modificationTime, mode."""
    d = F.col("d")
    return (
        io.visible_files(spread(_files(spark, data_dir)))
        .select("path", "modificationTime", udfs.decode_file(F.col("path"), F.col("content"))["mode"].alias("mode"))
        .filter(F.col("mode") != -1)
    )


def output_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output names that several decodable input files would write to."""
    named = _decodable(spark, data_dir).select(io.target_name("path").alias("name"), "path")
    files = named.groupBy("name").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    return files.select("name", F.size("paths").cast("long").alias("n_files"), "paths").where("n_files > 1")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and empty files per camera, day and lower-cased extension."""
    return (
        _files(spark, data_dir)
        .select(
            ingest_camera("path").alias("camera"),
            ingest_day("path").alias("day"),
            extension("path").alias("extension"),
            "length",
        )
        .groupBy("camera", "day", "extension")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("length").alias("total_bytes"),
            F.count(F.when(F.col("length") == 0, 1)).alias("n_empty"),
        )
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of non-empty files with identical bytes under different paths."""
    return (
        _files(spark, data_dir)
        .filter(F.col("length") > 0)
        .groupBy(F.md5("content").alias("digest"), F.sha2("content", 256).alias("key"), "length")
        .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.col("n_files") >= 2)
        .select("digest", "length", "n_files", "paths")
    )


def output_path(spark: SparkSession, data_dir: str, out_dir: str = "/out") -> DataFrame:
    """Output path per image: out_dir joined with the decoded last origin segment."""
    images = read_table(spark, data_dir, "images").select(F.col("image.origin").alias("origin"))
    named = images.select("origin", join_path(out_dir, png_target_name(decoded_origin_name("origin"))).alias("out_path"))
    counts = named.groupBy("out_path").agg(F.count(F.lit(1)).alias("n"))
    return named.join(counts, "out_path").select("origin", "out_path", (F.col("n") > 1).alias("clash"))


def write_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clash_dir: str | None = None
) -> DataFrame:
    """Write valid images as lossless PNGs, one per output path, then read them back.

    When several images share an output path, the smallest origin is
    written and the others are skipped and reported in a clash table
    (out_path, origin, written_origin) at ``clash_dir``. The result reports
    paths under the logical folder '/out'; the files themselves go to
    ``out_dir``. Both folders default to fresh ones under the session's
    checkpoint folder.
    """
    target = out_dir or work_dir(spark, "write_images") + "/out"
    images = spread(ops.valid_images(read_table(spark, data_dir, "images")))
    named = images.withColumn("origin", F.col("image.origin")).withColumn(
        "name", png_target_name(decoded_origin_name("origin"))
    )
    winners = io.write_named_images(named, target, "name", ["origin"])
    skipped = named.select("name", "origin").join(
        winners.select("name", F.col("origin").alias("written_origin")), "name"
    ).filter(F.col("origin") != F.col("written_origin"))
    skipped.select(join_path("/out", F.col("name")).alias("out_path"), "origin", "written_origin").write.mode(
        "errorifexists"
    ).parquet(clash_dir or work_dir(spark, "write_images_clashes"))
    back = winners.select("name", io.read_back(F.col("out_path")).alias("b"))
    b = F.col("b")
    return back.select(
        join_path("/out", F.col("name")).alias("out_path"),
        b["height"].alias("height"),
        b["width"].alias("width"),
        b["nChannels"].alias("nChannels"),
        b["mode"].alias("mode"),
        b["data"].alias("data"),
    )


def annotate_faces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cascade_id: int = 12,
    clash_dir: str | None = None,
) -> DataFrame:
    """The end-to-end job: decode files, detect faces, draw them, write one PNG per name.

    Returns one row: images_processed, images_invalid, files_written,
    name_clashes. The model is validated before any image is scored. Inputs
    that lost their name to another file are reported in a clash table
    (path, name, written_path) at ``clash_dir``; like ``out_dir`` it
    defaults to a fresh folder under the session's checkpoint folder.
    """
    from vistaspark.plans.pipeline import annotate_folder

    files = _files(spark, data_dir)
    cascades = read_table(spark, data_dir, "cascades")
    root = work_dir(spark, "annotate_faces")
    target = out_dir or root + "/out"
    return annotate_folder(files, cascades, target, cascade_id, clash_dir=clash_dir or root + "/clashes")


def annotate_faces_by_camera(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cascade_id: int = 12,
) -> DataFrame:
    """The end-to-end annotate job with its counts per camera folder.

    Returns camera, images_processed, images_invalid, files_written,
    name_clashes; summed over cameras they equal ``annotate_faces``.
    """
    from vistaspark.plans.pipeline import annotate_folder_by_camera

    files = _files(spark, data_dir)
    cascades = read_table(spark, data_dir, "cascades")
    root = work_dir(spark, "annotate_faces_by_camera")
    target = out_dir or root + "/out"
    return annotate_folder_by_camera(files, cascades, target, cascade_id, clash_dir=root + "/clashes")


def ingest_images_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Decode the folder into an image table keyed by path, partitioned by camera.

    Undecodable files go to a quarantine table beside it. Re-running on the
    same or a grown folder upserts by path (newest modificationTime wins).
    """
    from vistaspark.plans.pipeline import ImageTable

    root = table_dir or work_dir(spark, "image_table")
    table = ImageTable(spark, root)
    table.upsert(_files(spark, data_dir))
    return table.read().select("path", "camera", "height", "width", "nChannels", "mode", "data")
