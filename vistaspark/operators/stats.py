"""Skew-safe exact statistics built from aggregations.

Both helpers avoid a window over a raw group (which would put every row of a
hot camera into one task): they aggregate first, with map-side combining,
and only run windows over per-bucket summaries whose size is bounded by the
value or time domain, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percents: dict[str, int],
    coarse_bits: int = 20,
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    For percent p the result is the smallest value L with at least p% of the
    group's rows at or below L (rank k = ceil(p * n / 100), computed in
    integers). Two passes: counts per coarse bucket (value >> coarse_bits)
    locate the bucket holding rank k, then counts per exact value inside the
    chosen buckets only give the value. Returns group columns, n, and one
    column per entry of ``percents``.
    """
    g = list(group_cols)
    v = F.col(value_col)
    coarse = F.shiftright(v, coarse_bits).alias("coarse")
    buckets = df.groupBy(*g, coarse).agg(F.count(F.lit(1)).alias("cnt"))
    w_cum = Window.partitionBy(*g).orderBy("coarse").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*g)
    buckets = buckets.withColumn("cum", F.sum("cnt").over(w_cum)).withColumn("n", F.sum("cnt").over(w_all))
    targets = None
    for name, pct in percents.items():
        k = ((F.col("n") * int(pct) + 99) / 100).cast("long")
        t = buckets.filter((F.col("cum") >= k) & (F.col("cum") - F.col("cnt") < k)).select(
            *g, "coarse", "n", F.lit(name).alias("pname"), (k - (F.col("cum") - F.col("cnt"))).alias("k_in")
        )
        targets = t if targets is None else targets.unionByName(t)
    rows = df.select(*g, coarse, v.alias("value"))
    exact = (
        rows.join(targets.select(*g, "coarse").distinct(), g + ["coarse"])
        .groupBy(*g, "coarse", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w_val = Window.partitionBy(*g, "coarse").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = exact.withColumn("cum", F.sum("cnt").over(w_val))
    picked = (
        exact.join(targets, g + ["coarse"])
        .filter((F.col("cum") >= F.col("k_in")) & (F.col("cum") - F.col("cnt") < F.col("k_in")))
        .select(*g, "n", "pname", "value")
    )
    pivoted = picked.groupBy(*g, "n").pivot("pname", list(percents)).agg(F.first("value"))
    return pivoted


def gap_sessions(
    df: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    distinct_col: str | None = None,
) -> DataFrame:
    """Sessions per key: a new session starts when the gap since the previous
    event exceeds ``gap_seconds`` (a gap of exactly that length continues it).

    Time is cut into buckets of ``gap_seconds``. Only the earliest event of a
    bucket can open a session (any earlier event in the same bucket is closer
    than the gap), and it does so exactly when the previous bucket is empty or
    ended more than the gap before it. Each bucket then inherits the start of
    the latest opening bucket at or before it. Events are only aggregated;
    windows run over bucket summaries.

    Returns key, session_start, session_end, n_events and, when
    ``distinct_col`` is given, n_distinct.
    """
    gap_us = int(gap_seconds) * 1_000_000
    ev = df.select(
        F.col(key_col).alias("key"),
        F.unix_micros(F.col(time_col)).alias("t"),
        *([F.col(distinct_col).alias("d")] if distinct_col else []),
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(gap_us)).cast("long"))
    summary = ev.groupBy("key", "bucket").agg(
        F.min("t").alias("t_min"), F.max("t").alias("t_max"), F.count(F.lit(1)).alias("cnt")
    )
    w = Window.partitionBy("key").orderBy("bucket")
    summary = (
        summary.withColumn("prev_bucket", F.lag("bucket").over(w))
        .withColumn("prev_max", F.lag("t_max").over(w))
        .withColumn(
            "opens",
            F.col("prev_bucket").isNull()
            | (F.col("prev_bucket") < F.col("bucket") - 1)
            | (F.col("t_min") - F.col("prev_max") > F.lit(gap_us)),
        )
        .withColumn(
            "start",
            F.last(F.when(F.col("opens"), F.col("t_min")), ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    sessions = summary.groupBy("key", "start").agg(
        F.max("t_max").alias("end"), F.sum("cnt").alias("n_events")
    )
    if distinct_col:
        distinct = (
            ev.join(summary.select("key", "bucket", "start"), ["key", "bucket"])
            .groupBy("key", "start")
            .agg(F.countDistinct("d").alias("n_distinct"))
        )
        sessions = sessions.join(distinct, ["key", "start"])
    return sessions.select(
        F.col("key").alias(key_col),
        F.timestamp_micros(F.col("start")).alias("session_start"),
        F.timestamp_micros(F.col("end")).alias("session_end"),
        "n_events",
        *(["n_distinct"] if distinct_col else []),
    )
