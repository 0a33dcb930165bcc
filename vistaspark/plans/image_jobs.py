"""Jobs over the decoded image table (``images``: one ``image`` struct per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.functions import udfs
from vistaspark.functions.columns import frame_camera, frame_day, valid_image
from vistaspark.operators import images as ops
from vistaspark.sources.tables import read_table, spread, work_dir


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _pixel_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images only, spread over the cluster before any pixel UDF runs."""
    return spread(ops.valid_images(_images(spark, data_dir)))


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each image row into origin, size, channels, mode and byte length."""
    return ops.image_metadata(_images(spark, data_dir))


def image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of every valid image as (origin, y, x, c, v)."""
    return ops.image_pixels(_pixel_images(spark, data_dir))


def to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-bit luma of each image; null for invalid images."""
    df = spread(_images(spark, data_dir))
    return ops.to_grayscale(df).select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        "gray",
    )


def equalize_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-equalized gray image of each image; null for invalid images."""
    df = spread(_images(spark, data_dir))
    return ops.equalize_histogram(df).select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        "equalized",
    )


def gray_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """256-bin gray-level histogram per valid image."""
    return ops.gray_histograms(_pixel_images(spark, data_dir))


def brightness_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and range of gray levels per valid image."""
    return ops.brightness_contrast(_pixel_images(spark, data_dir))


def low_contrast_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images whose gray standard deviation is 10 or less (too flat to score)."""
    return ops.low_contrast_images(_pixel_images(spark, data_dir))


def downscale_image(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Gray images shrunk by ``factor`` with the detector's bilinear rule."""
    return ops.downscale_image(_pixel_images(spark, data_dir), factor)


def validate_images(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The quarantine: invalid image rows with the first reason that applies.

    The rows are written as a quarantine table at ``quarantine_dir`` (a fresh
    folder under the session's checkpoint folder by default) while the valid
    rows are handed on unchanged (``split_valid``); returns the table written.
    """
    target = quarantine_dir or work_dir(spark, "image_quarantine")
    ops.split_valid(_images(spark, data_dir), target)
    return spark.read.parquet(target)


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images processed, split into valid and invalid; one row."""
    v = valid_image("image")
    return _images(spark, data_dir).agg(
        F.count(F.lit(1)).alias("images_total"),
        F.count(F.when(v, 1)).alias("images_valid"),
        F.count(F.when(~v, 1)).alias("images_invalid"),
    )


def image_stats_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: images, usable images, channel mix and mean size of usable ones."""
    i = F.col("image")
    v = valid_image("image")
    return (
        _images(spark, data_dir)
        .select(frame_camera(i["origin"]).alias("camera"), v.alias("valid"), i["mode"].alias("mode"),
                i["width"].alias("width"), i["height"].alias("height"))
        .groupBy("camera")
        .agg(
            F.count(F.lit(1)).alias("n_images"),
            F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
            F.count(F.when(F.col("valid") & (F.col("mode") == 0), 1)).alias("n_gray"),
            F.count(F.when(F.col("valid") & (F.col("mode") == 16), 1)).alias("n_bgr"),
            F.count(F.when(F.col("valid") & (F.col("mode") == 24), 1)).alias("n_bgra"),
            F.avg(F.when(F.col("valid"), F.col("width"))).alias("avg_width"),
            F.avg(F.when(F.col("valid"), F.col("height"))).alias("avg_height"),
        )
    )


def invalid_rate_by_camera_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unusable images per camera and capture day."""
    i = F.col("image")
    return (
        _images(spark, data_dir)
        .select(frame_camera(i["origin"]).alias("camera"), frame_day(i["origin"]).alias("day"),
                valid_image("image").alias("valid"))
        .groupBy("camera", "day")
        .agg(F.count(F.lit(1)).alias("n_images"), F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"))
        .withColumn("invalid_share", F.col("n_invalid") / F.col("n_images"))
    )


def pixel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity totals per camera over valid images: pixels, samples, raw and gray sums."""
    i = F.col("image")
    t = F.col("t")
    per_image = _pixel_images(spark, data_dir).select(
        frame_camera(i["origin"]).alias("camera"),
        (i["height"].cast("long") * i["width"]).alias("pixels"),
        F.octet_length(i["data"]).cast("long").alias("samples"),
        udfs.sample_totals(i).alias("t"),
    )
    return per_image.groupBy("camera").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum("pixels").alias("n_pixels"),
        F.sum("samples").alias("n_samples"),
        F.sum(t["sample_sum"]).alias("sample_sum"),
        F.sum(t["gray_sum"]).alias("gray_sum"),
    )


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of valid images with identical pixels under different origins.

    Images are the same if their sizes and two digests of their pixels are.
    """
    i = F.col("image")
    keyed = ops.valid_images(_images(spark, data_dir)).select(
        i["origin"].alias("origin"),
        i["height"].alias("height"),
        i["width"].alias("width"),
        i["nChannels"].alias("nChannels"),
        i["mode"].alias("mode"),
        F.sha2(i["data"], 256).alias("key"),
        F.md5(i["data"]).alias("digest"),
    )
    group = ["key", "digest", "height", "width", "nChannels", "mode"]
    sets = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.array_sort(F.collect_list("origin")).alias("origins"),
    )
    return sets.filter(F.col("n_images") >= 2).select("digest", "height", "width", "nChannels", "n_images", "origins")


def sample_images_per_camera(spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.05):
    """A reproducible Bernoulli sample of valid images, independent per image.

    The keep decision hashes (seed, origin), so it does not depend on
    partitioning, file layout or task order, and re-runs give the same sample.
    """
    i = F.col("image")
    df = ops.valid_images(_images(spark, data_dir)).select(i["origin"].alias("origin"))
    u = (F.xxhash64(F.lit(int(seed)), F.col("origin")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(
        1 << 53
    )
    return df.filter(u < F.lit(float(fraction))).select("origin", frame_camera("origin").alias("camera"))
