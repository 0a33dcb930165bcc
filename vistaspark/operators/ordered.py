"""Ordered operations whose groups may be arbitrarily large.

``next_in_group`` gives each row a value from the row that follows it in its
group's order, like ``lead`` over a window partitioned by the group, but
without putting a whole group into one task: rows are range-partitioned on
(group, order) so that a hot group is split across many partitions, the
partition assignment is fixed by a checkpoint, ``lead`` runs inside each
partition, and each partition's last row takes its successor from the first
row of the next non-empty partition (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistaspark.sources.tables import materialize, write_and_read


def next_in_group(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    value_col: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``output_col`` = ``value_col`` of the next row of the same group in
    ``order_cols`` order (null for the group's last row). The order must be
    total within a group (make the last order column unique)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group_col] + list(order_cols)
    ranged = materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    )
    w = Window.partitionBy("_pid").orderBy(*keys)
    local = ranged.withColumn("_next_group", F.lead(group_col).over(w)).withColumn(
        "_next_value", F.lead(value_col).over(w)
    )
    # First row of every partition, then for each partition the first row of the next non-empty one.
    firsts = ranged.groupBy("_pid").agg(
        F.min(F.struct(*[F.col(c) for c in keys], F.col(value_col).alias("_v"))).alias("_first")
    )
    successor = firsts.select(
        "_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_succ")
    )
    # One row per partition: a proven size bound, so it is broadcast.
    joined = local.join(F.broadcast(successor), "_pid", "left")
    succ_group = F.col("_succ")[group_col]
    boundary_value = F.when(succ_group == F.col(group_col), F.col("_succ")["_v"])
    result = joined.withColumn(
        output_col,
        F.when(F.col("_next_group").isNull(), boundary_value).when(
            F.col("_next_group") == F.col(group_col), F.col("_next_value")
        ),
    )
    return result.drop("_pid", "_next_group", "_next_value", "_succ")


def running_total(df: DataFrame, order: str, value: str, output: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows before each one in ``order``, whose values must differ.

    Sorted ranges are summed side by side and then moved by the totals of those before them.
    """
    ranged = write_and_read(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = totals.selectExpr("_range", "sum(_total) OVER (ORDER BY _range) - _total AS _before")
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(order)) - F.col(value)
    return ranged.join(F.broadcast(before), "_range").withColumn(output, F.col("_before") + within).drop("_range", "_before")
