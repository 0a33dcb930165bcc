"""Image folders: reading files as image rows and writing image files.

Reading uses Spark's ``binaryFile`` source (path, modificationTime, length,
content) and decodes on executors. Tasks write each file under a temporary
name and rename it into place, so a retried or speculative task never leaves
a partial file; a failed write raises and fails the job.

``write_named_images`` implements "one file per target name" without
shuffling pixels: every candidate is encoded and staged by its own key on
the executor that holds it, a narrow aggregation picks each name's winner,
and a commit step renames the winners into place and removes the staging
folder this run created.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vistaspark.functions import codecs, udfs
from vistaspark.functions.columns import base_name, is_hidden_name, png_target_name
from vistaspark.sources.tables import write_and_read


def filesystem(uri: str):
    """(filesystem, path) for a local path or a URI such as hdfs:// or s3://."""
    if uri.startswith("file:"):
        rest = uri[len("file:") :]
        return pafs.LocalFileSystem(), rest[2:] if rest.startswith("//") else rest
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_file(uri: str, payload: bytes) -> None:
    """Write bytes atomically: a uniquely named temporary file, then a rename."""
    fs, path = filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(payload)
    fs.move(tmp, path)


def read_file(uri: str) -> bytes:
    fs, path = filesystem(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


def move_file(src: str, dst: str) -> None:
    """Rename src to dst, replacing dst; a repeated call after success is a no-op."""
    fs, s = filesystem(src)
    _, d = filesystem(dst)
    if fs.get_file_info(s).type == pafs.FileType.NotFound and fs.get_file_info(d).type == pafs.FileType.File:
        return
    parent = d.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    fs.move(s, d)


def remove_tree(uri: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, path = filesystem(uri)
    try:
        fs.delete_dir(path)
    except FileNotFoundError:
        pass


@udfs.arrow_udf(T.BooleanType())
def _write(paths: pa.Array, payloads: pa.Array) -> pa.Array:
    for path, payload in zip(paths, payloads, strict=True):
        if not payload.is_valid:
            raise ValueError(f"no bytes to write for {path}")
        write_file(path.as_py(), payload.as_py())
    return pa.array([True] * len(paths), type=pa.bool_())


def write_payloads(df: DataFrame, path_col: str = "path", payload_col: str = "payload") -> None:
    """Write every row's bytes to its path. A repeated task writes the same files again."""
    df.select(_write(F.col(path_col), F.col(payload_col)).alias("written")).agg(F.count("written")).collect()


def path_exists(path: str) -> bool:
    fs, name = filesystem(path)
    return fs.get_file_info(name).type != pafs.FileType.NotFound


def list_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` at any depth, as the binaryFile listing."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def read_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every visible, non-empty file under a folder decoded by Spark's image source, JPEG included.

    Returns path, relative to the folder and spelled as on disk, and the image struct. Files that are
    no images have sides and mode of -1.
    """
    images = spark.read.format("image").option("recursiveFileLookup", "true").load(folder)
    whole = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    root = F.lit(filesystem(folder)[1].rstrip("/") + "/")
    return images.select(F.substring(whole, F.instr(whole, root) + F.length(root), F.length(whole)).alias("path"), "image")


def visible_files(files: DataFrame) -> DataFrame:
    """Files that give an image row: not hidden ('_' or '.') and not empty."""
    return files.filter(~is_hidden_name("path") & (F.col("length") > 0))


def decode_files(files: DataFrame) -> DataFrame:
    """One image row per visible file: path, origin, height, width, nChannels, mode, data."""
    d = F.col("d")
    # Marked non-deterministic so that steps that use the image don't each decode the file again.
    decode = udfs.decode_file.asNondeterministic()
    return (
        visible_files(files)
        .select("path", "modificationTime", decode(F.col("path"), F.col("content")).alias("d"))
        .select(
            "path",
            "modificationTime",
            d["origin"].alias("origin"),
            d["height"].alias("height"),
            d["width"].alias("width"),
            d["nChannels"].alias("nChannels"),
            d["mode"].alias("mode"),
            d["data"].alias("data"),
        )
    )


def as_image_struct(decoded: DataFrame) -> DataFrame:
    """Packs decoded columns into Spark's ``image`` struct."""
    return decoded.withColumn(
        "image",
        F.struct(
            F.col("origin"), F.col("height"), F.col("width"), F.col("nChannels"), F.col("mode"), F.col("data")
        ),
    )


def target_name(path_col="path") -> "F.Column":
    """Output file name: the base name, with '.png' appended unless it ends in .png/.bmp."""
    return png_target_name(base_name(path_col))


def write_png(path: str, height: int, width: int, channels: int, data: bytes) -> None:
    write_file(path, codecs.encode_png(height, width, channels, data))


@udfs.arrow_udf(T.BooleanType())
def _write_valid(paths: pa.Array, images: pa.Array) -> pa.Array:
    """Encode and write the valid images one by one, so that a task never holds many files."""
    written = []
    for path, image in zip(paths, images, strict=True):
        img = image.as_py()
        written.append(udfs.is_valid(img))
        if written[-1]:
            write_png(path.as_py(), img["height"], img["width"], img["nChannels"], img["data"])
    return pa.array(written, type=pa.bool_())


def _write_images(placed: DataFrame) -> DataFrame:
    return placed.withColumn("staged", _write_valid.asNondeterministic()(F.col("stage_path"), F.col("image")))


def stage_images(
    images: DataFrame,
    out_dir: str,
    name_col: str,
    order_cols: list[str],
    keep: tuple[str, ...] = (),
    write: Callable[[DataFrame], DataFrame] = _write_images,
) -> DataFrame:
    """Write every valid image as a PNG to a place of its own below ``out_dir``, in one pass over the images.

    Returns the table of all rows, valid or not, without pixels: the name, the order columns, those to
    ``keep``, whether an image was written (``staged``) and where (``stage_path``). ``write`` adds ``staged``; it
    may write something else than the image itself, and add columns to keep.
    """
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}/"
    parts = [F.col(c).cast("string") for c in order_cols] + [F.col(name_col)]
    placed = images.withColumn("stage_path", F.concat(F.lit(staging), F.sha2(F.concat_ws("/", *parts), 256), F.lit(".png")))
    # Read back, the table is fixed: nothing is decoded, scored or written again. A folder of many small files is
    # read by very many tasks, so their few rows are brought together first, else each would write a file for them.
    rows = write(placed).select(name_col, *order_cols, *keep, "stage_path", "staged").hint("rebalance")
    return write_and_read(rows, "staged-images")


def commit_images(
    staged: DataFrame, out_dir: str, name_col: str, order_cols: list[str], earlier: DataFrame | None = None
) -> DataFrame:
    """Move one staged image per name into place, the one with the smallest order columns, and remove the others.

    ``earlier`` may give the order columns of images that are in place (name and ``best``, a struct): these
    are replaced only by one that orders before them. Returns the moved ones: name, order columns and
    out_path. Only names and order columns are shuffled.
    """
    order = F.struct(*order_cols)
    best = staged.where("staged").groupBy(name_col).agg(F.min(F.struct(order.alias("k"), F.col("stage_path"))).alias("w"))
    if earlier is not None:
        best = best.join(earlier, name_col, "left").where("best IS NULL OR w.k < best")
    winners = (
        best
        .select(name_col, F.col("w")["stage_path"].alias("_stage"), *[F.col("w")["k"][c].alias(c) for c in order_cols])
        .withColumn("out_path", F.concat(F.lit(out_dir.rstrip("/") + "/"), F.col(name_col)))
    )
    committed = _commit(winners)
    some = staged.select("stage_path").first()
    if some:
        remove_tree(some["stage_path"].rsplit("/", 1)[0])
    return committed


def write_named_images(images: DataFrame, out_dir: str, name_col: str, order_cols: list[str]) -> DataFrame:
    """Write one lossless PNG per target name; the smallest ``order_cols`` wins.

    Returns the winners (name, out_path, order columns) after commit.
    """
    return commit_images(stage_images(images, out_dir, name_col, order_cols), out_dir, name_col, order_cols)


@udfs.arrow_udf(T.BooleanType())
def _move(src: pa.Array, dst: pa.Array) -> pa.Array:
    for s, d in zip(src.to_pylist(), dst.to_pylist()):
        move_file(s, d)
    return pa.array([True] * len(src), type=pa.bool_())


def _commit(winners: DataFrame) -> DataFrame:
    """Rename each winner's staged file to its final path; returns the winners.

    The winner table is checkpointed first so that the renames run once over
    a fixed table; a retried rename task finds its files already in place.
    """
    fixed = write_and_read(winners, "named-images")
    fixed.select(_move(F.col("_stage"), F.col("out_path")).alias("m")).agg(F.count("m")).collect()
    return fixed.drop("_stage")


@udfs.arrow_udf(udfs.DECODED)
def read_back(paths: pa.Array) -> pa.Array:
    """Read and decode files by path (used to verify written images)."""
    return udfs.decode_batch(paths, pa.array([read_file(p) for p in paths.to_pylist()], type=pa.binary()))
