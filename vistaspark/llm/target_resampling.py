"""Drawing the documents that look most like a target collection, without replacement.

Every hashed feature weighs by how much more frequent it is in the target than in the corpus. A
document's score is the sum of its features' weights plus Gumbel noise from its id, so taking
the highest scores draws documents in proportion to their importance. The lowest score that is
still drawn is found by counting around random pivots; only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, slices, texts, write_and_read
from vistaspark.llm.ngram_buckets import ngram_buckets

BUCKETS = 10_000
PIVOTS = 12
KEY = ("place", "no_id", "id", "n_features")


def bucket_counts(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(ngram_buckets(part.column("text"), n_buckets)[0], minlength=n_buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(total[filled])], names=["bucket", "n"])

    found = np.zeros(n_buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's weight: a thousand times the log ratio of its smoothed shares, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + n) / ((corpus + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each text's words, features and the sum of its features' gains."""

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, rows, n_words = ngram_buckets(batch.column("text"), len(gains))
        sums = np.zeros(batch.num_rows, np.int64)
        # Runs of one length stand in row order, so each row is one stretch of each.
        turn = np.flatnonzero(np.diff(rows, prepend=-1))
        if len(turn):
            np.add.at(sums, rows[turn], np.add.reduceat(gains[buckets], turn))
        n_features = np.bincount(rows, minlength=batch.num_rows)
        arrays = [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (n_words, n_features, sums))]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs, one, "doc_id long, n_words long, n_features long, weight long")


def _literal(key: tuple) -> Column:
    return F.struct(*(F.lit(v).cast("boolean" if isinstance(v, bool) else "long").alias(c) for v, c in zip(key, KEY, strict=True)))


def kth_key(rows: DataFrame, k: int, seed: int = 0) -> tuple:
    """The k-th smallest ``key`` of all rows, from 1.

    Each turn draws a few keys at random among those still in question, and counts exactly how
    many are below and equal to each. So no more than these few keys ever reach the driver.
    """
    low = high = None
    while True:
        left = rows
        if low is not None:
            left = left.where(F.col("key") > _literal(low))
        if high is not None:
            left = left.where(F.col("key") < _literal(high))
        draws = [F.min_by("key", F.xxhash64("key", F.lit(seed + i))).alias(f"draw{i}") for i in range(PIVOTS)]
        pivots = sorted({tuple(p) for p in left.agg(*draws).first()})
        sums = [F.count_if(test).alias(f"{name}{i}") for i, p in enumerate(pivots)
                for name, test in (("below", F.col("key") < _literal(p)), ("equal", F.col("key") == _literal(p)))]
        counts = left.agg(*sums).first()
        passed = 0
        for i, pivot in enumerate(pivots):
            if k <= counts[f"below{i}"]:
                high = pivot
                break
            passed = counts[f"below{i}"] + counts[f"equal{i}"]
            if k <= passed:
                return pivot
            low = pivot
        k, seed = k - passed, seed + PIVOTS


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds rank, from 1 by ``key``: sorted ranges are numbered side by side, then moved by the sizes of those before."""
    placed = rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("at", F.monotonically_increasing_id())
    placed = write_and_read(placed, "drawn-documents").withColumn("range", F.shiftright("at", 33))
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.selectExpr("range", "sum(n) OVER (ORDER BY range) - n AS before")
    within = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "range").withColumn("rank", F.col("before") + within + 1)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Scores all documents and ranks the drawn ones: ``percent`` of those with ``min_words`` words.

    Returns doc_id, n_features, weight, score and rank, which is null for documents not drawn.
    Equal scores go by the smaller id, null ids last, then by the number of features; rows that are
    equal in all of these are drawn in any order. Null texts have no features and weigh 0. Repeated
    rows count and compete as often as they occur. An empty target makes rare features weigh most.
    Other columns are ignored, and no documents give no rows.
    """
    rows = texts(docs, id_col, text_col)
    wanted = target.select(F.col(target_text_col).cast("string").alias("text"))
    weighed = weigh(rows, bucket_gains(bucket_counts(rows), bucket_counts(wanted)))
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = write_and_read(weighed.withColumn("score", F.col("weight") + noise), "scored-documents")
    able = F.col("n_words") >= min_words
    k = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    values = (-F.col("score"), F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0).cast("long")), F.col("n_features"))
    keyed = scored.withColumn("key", F.struct(*(v.alias(c) for v, c in zip(values, KEY, strict=True))))
    last = _literal(kth_key(keyed.where(able).select("key"), k))
    winners = _ranked(keyed.where(able & (F.col("key") <= last)))
    others = keyed.where(~able | (F.col("key") > last))
    return winners.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank")).unionByName(
        others.select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents that resembles the benchmark items most."""
    return draw_like_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
