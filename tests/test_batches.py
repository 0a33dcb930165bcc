"""How much of a table of images the steps of a job hold at a time."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from vistaspark.functions.columns import IMAGE
from vistaspark.operators import training
from vistaspark.sources import image_files
from vistaspark.sources.tables import deal_out, read_table


def test_steps_get_a_few_megabytes_at_a_time(spark, scratch):
    side = 200
    rows = [((str(k), side, side, 3, 16, bytes(side * side * 3)),) for k in range(120)]
    spark.createDataFrame(rows, f"image {IMAGE.simpleString()}").coalesce(1).write.parquet(scratch + "/images.parquet")

    @F.arrow_udf("long")
    def size(images: pa.Array) -> pa.Array:
        return pa.array([images.nbytes] * len(images))

    sizes = [r[0] for r in read_table(spark, scratch, "images").select(size("image")).collect()]
    assert len(sizes) == 120 and max(sizes) < 5 << 20


def test_rows_of_one_file_are_dealt_out_evenly(spark, scratch):
    spark.range(0, 3200, numPartitions=1).write.parquet(scratch + "/t")
    counts = deal_out(spark.read.parquet(scratch + "/t")).groupBy(F.spark_partition_id()).count().collect()
    assert len(counts) >= 4 * spark.sparkContext.defaultParallelism and max(r["count"] for r in counts) < 200


def test_many_small_tasks_leave_few_files(spark, scratch):
    rows = [(str(k), f"{k}.png", (str(k), 1, 1, 1, 0, b"a")) for k in range(64)]
    images = spark.createDataFrame(rows, f"path string, name string, image {IMAGE.simpleString()}").repartition(32)
    staged = image_files.stage_images(images, scratch, "name", ["path"])
    assert staged.where("staged").count() == 64 and len(staged.inputFiles()) <= 4


def test_responses_of_few_windows_are_held_together():
    levels = np.random.default_rng(1).integers(0, 256, (300, 400), dtype=np.uint8)
    face = [k % 2 == 0 for k in range(300)]
    windows = pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in levels], pa.binary()), pa.array(face)], names=["levels", "face"])
    sizes = [coded.num_rows for coded in training._coded(20, 20)(iter([windows]))]
    assert sum(sizes) == 150 * 2 + 150 * 4 and max(sizes) <= 64
