"""Per-image operators on DataFrames with an ``image`` struct column.

All of them are narrow (no shuffle): metadata and validity are JVM
expressions; pixel work is one Arrow UDF per image batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.functions import udfs
from vistaspark.functions.columns import frame_camera, invalid_reason, valid_image


def image_metadata(df: DataFrame, image: str = "image") -> DataFrame:
    """origin, height, width, nChannels, mode and byte length, unvalidated."""
    i = F.col(image)
    return df.select(
        i["origin"].alias("origin"),
        i["height"].alias("height"),
        i["width"].alias("width"),
        i["nChannels"].alias("nChannels"),
        i["mode"].alias("mode"),
        F.octet_length(i["data"]).cast("long").alias("n_bytes"),
    )


def with_validity(df: DataFrame, image: str = "image", output_col: str = "valid") -> DataFrame:
    return df.withColumn(output_col, valid_image(image))


def valid_images(df: DataFrame, image: str = "image") -> DataFrame:
    """Rows whose image passes the validity checks."""
    return df.filter(valid_image(image))


def quarantine(df: DataFrame, image: str = "image") -> DataFrame:
    """Invalid rows with the first failing check as ``reason``."""
    i = F.col(image)
    return (
        df.select(F.col(image), invalid_reason(image).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .select(
            i["origin"].alias("origin"),
            "reason",
            i["height"].alias("height"),
            i["width"].alias("width"),
            i["nChannels"].alias("nChannels"),
            i["mode"].alias("mode"),
            F.octet_length(i["data"]).cast("long").alias("n_bytes"),
        )
    )


def split_valid(df: DataFrame, quarantine_path: str, image: str = "image") -> DataFrame:
    """Write the invalid rows (as ``quarantine`` gives them) to a Parquet table
    at ``quarantine_path`` and return the valid rows, unchanged, for the next step."""
    quarantine(df, image).write.mode("errorifexists").parquet(quarantine_path)
    return valid_images(df, image)


def image_pixels(df: DataFrame, image: str = "image") -> DataFrame:
    """One row per sample (origin, y, x, c, v) of every valid image.

    The bytes become an int array in one Arrow batch call; ``posexplode`` and
    the index arithmetic then run in generated JVM code.
    """
    i = F.col(image)
    # Marked non-deterministic so that the generator does not plan the UDF twice.
    values = udfs.sample_values.asNondeterministic()
    return (
        valid_images(df, image)
        .select(i["origin"].alias("origin"), i["width"].alias("w"), i["nChannels"].alias("n"), values(i).alias("v"))
        .select("origin", "w", "n", F.posexplode("v").alias("pos", "v"))
        .select(
            "origin",
            (F.col("pos") / (F.col("w") * F.col("n"))).cast("int").alias("y"),
            ((F.col("pos") % (F.col("w") * F.col("n"))) / F.col("n")).cast("int").alias("x"),
            (F.col("pos") % F.col("n")).cast("int").alias("c"),
            F.col("v").cast("int").alias("v"),
        )
    )


def to_grayscale(df: DataFrame, image: str = "image", output_col: str = "gray") -> DataFrame:
    """Adds 8-bit luma bytes (null for invalid images), keeping the original."""
    return df.withColumn(output_col, udfs.gray_image(F.col(image)))


def equalize_histogram(df: DataFrame, image: str = "image", output_col: str = "equalized") -> DataFrame:
    """Adds the histogram-equalized luma bytes (gray and equalize in one pass)."""
    return df.withColumn(output_col, udfs.equalized_image(F.col(image)))


def gray_histograms(df: DataFrame, image: str = "image") -> DataFrame:
    i = F.col(image)
    return valid_images(df, image).select(i["origin"].alias("origin"), udfs.gray_histogram(i).alias("hist"))


def brightness_contrast(df: DataFrame, image: str = "image") -> DataFrame:
    """Mean, population standard deviation, minimum and maximum gray level."""
    i = F.col(image)
    m = F.col("m")
    n = m["n"].cast("double")
    mean = m["total"].cast("double") / n
    # Population variance from exact integer moments: (n*Q - S^2) / n^2.
    var = (m["n"].cast("decimal(38,0)") * m["total_sq"] - m["total"].cast("decimal(38,0)") * m["total"]).cast(
        "double"
    ) / (n * n)
    return (
        valid_images(df, image)
        .select(i["origin"].alias("origin"), udfs.gray_moments(i).alias("m"))
        .select(
            "origin",
            mean.alias("mean_gray"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_gray"),
            m["min_gray"].cast("int").alias("min_gray"),
            m["max_gray"].cast("int").alias("max_gray"),
        )
    )


def low_contrast_images(df: DataFrame, image: str = "image", max_std: float = 10.0) -> DataFrame:
    """Images whose gray standard deviation is at most ``max_std``."""
    stats = brightness_contrast(df, image)
    return stats.filter(F.col("std_gray") <= max_std).select(
        "origin", frame_camera("origin").alias("camera"), "std_gray"
    )


def downscale_image(df: DataFrame, factor: float, image: str = "image") -> DataFrame:
    """Gray images shrunk by ``factor``; images that shrink to nothing give no row."""
    i = F.col(image)
    d = F.col("d")
    return (
        valid_images(df, image)
        .select(i["origin"].alias("origin"), udfs.downscaled_gray(i, F.lit(float(factor))).alias("d"))
        .filter(d.isNotNull())
        .select("origin", d["dw"].alias("dw"), d["dh"].alias("dh"), d["data"].alias("data"))
    )


def draw_boxes(df: DataFrame, faces: str = "faces", image: str = "image", color=(0, 255, 0)) -> DataFrame:
    """Original images with box outlines; one-channel images become BGR."""
    i = F.col(image)
    draw = udfs.draw_green if tuple(color) == (0, 255, 0) else udfs.draw_udf(color)
    drawn = F.col("drawn")
    return (
        valid_images(df, image)
        .select(
            i["origin"].alias("origin"),
            i["height"].alias("height"),
            i["width"].alias("width"),
            draw(i, F.col(faces)).alias("drawn"),
        )
        .select("origin", "height", "width", drawn["nChannels"].alias("nChannels"), drawn["data"].alias("data"))
    )


def annotated_image(df: DataFrame, faces: str = "faces", image: str = "image", output_col: str = "annotated"):
    """Adds an ``annotated`` image struct: the original with green outlines."""
    i = F.col(image)
    drawn = udfs.draw_green(i, F.col(faces))
    return df.withColumn(
        output_col,
        F.when(
            valid_image(image),
            F.struct(
                i["origin"].alias("origin"),
                i["height"].alias("height"),
                i["width"].alias("width"),
                drawn["nChannels"].alias("nChannels"),
                F.when(drawn["nChannels"] == 4, F.lit(24)).otherwise(F.lit(16)).alias("mode"),
                drawn["data"].alias("data"),
            ),
        ),
    )
