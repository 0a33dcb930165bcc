"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from vistaspark.sources.shipping import ship_package

TABLES = ("images", "image_files", "cascades", "detector_runs", "detections", "annotations")


ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python functions a few MB at a time, unless the session has a size of its own.

    Each step of a task that works on pixels or texts holds a batch, its results and copies of both,
    and a job has several steps. With Spark's default of 64 MB they fill an executor.
    """
    if spark.conf.get(ARROW_BATCH, None) is None:
        spark.conf.set(ARROW_BATCH, size)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; Catalyst prunes and pushes down."""
    ship_package(spark)
    bound_batches(spark, "1m")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    Large inputs already arrive in many file splits and are left alone (no
    shuffle); a small table stored as one row group would otherwise leave all
    pixel work to a single task.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal_out(df: DataFrame) -> DataFrame:
    """Deal rows out evenly over several tasks for each core.

    For work that costs far more than moving the rows, such as face detection. One task reads each row
    group of a file, however large, so that few tasks may have all the rows.
    """
    return df.repartition(max(df.rdd.getNumPartitions(), 4 * df.sparkSession.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (the context's checkpoint directory, else
    ``spark.checkpoint.dir``). Only a local-mode session without one gets a
    temporary folder of its own; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="vistaspark-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables a job writes, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives executor loss).

    An eager checkpoint runs one job to compute the rows and another to
    write them; the rows are persisted in between so that the write reads
    them back instead of computing the last stage (for example, image
    decoding) a second time. A lost cached block is recomputed from lineage.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def local_path(uri: str) -> str:
    """Plain file-system path for a file: URI (other schemes are returned as is)."""
    if uri.startswith("file://"):
        return uri[len("file://") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    return uri


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh folder under the shared checkpoint folder and read it back.

    The rows are computed once, survive lost executors, and have a known size when Spark plans a join.
    """
    folder = work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
