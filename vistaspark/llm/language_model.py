"""Scoring texts with a hashed maximum-entropy model that predicts a word's class, then the word.

A word's class is its own if the word is among the most frequent, else it follows from the
word's last letters. The class is predicted by a softmax over features of the words before:
the previous one, the two previous ones together, and single ones further back. Features are
hashed into buckets; what a bucket says about a class is the log ratio of their joint count to
chance, over all training texts. Weights for each feature and class are then learned by gradient
updates that all tasks add to, each update from another part of the training texts. Within its
class a word has its share of the class's count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, texts, write_and_read
from vistaspark.llm.words import find_words, mix

N_OWN = 15  # frequent words with a class of their own, besides the end of a text
N_CLASSES = 64
BUCKETS = 1 << 13
SHAPES = ((1,), (1, 2), (2,), (3,))  # distances of the words that a feature joins
FREQUENT = 1 << 18
UPDATES = 6
PRIOR = 20.0
FAN_IN = 64
PART = 1 << 12
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)


@dataclass
class Tokens:
    """All tokens of a batch, an end after each text; ``first`` has each text's first token."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray
    keys: np.ndarray


def find_tokens(batch: pa.RecordBatch) -> Tokens:
    words = find_words(batch.column("text"), fold_case=True)
    n = len(words)
    first = words.first + np.arange(n + 1)
    hashes = np.full(first[-1], END)
    endings = np.zeros(first[-1], np.int64)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(n), np.diff(words.first))
    hashes[at] = words.hashes
    last = words.data[words.ends - 1].astype(np.int64) | 32
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) | 32
    endings[at] = (last * 31 + before * 7919) % (N_CLASSES - N_OWN - 1)
    # Equal rows have equal keys: the id and the words in their order.
    ids = np.array([d if d is not None else -1 for d in batch.column("doc_id").to_pylist()], np.int64).view(np.uint64)
    place = np.arange(first[-1], dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    keys = np.add.reduceat(mix(hashes + mix(place)), first[:-1]) if n else ids
    return Tokens(hashes, endings, first, mix(keys ^ mix(ids)).view(np.int64))


@dataclass
class Counts:
    """Training counts: of the most frequent words, sorted by hash, and of each class."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_total: np.ndarray
    class_words: np.ndarray
    total: int
    distinct: int

    def classes(self, tokens: Tokens) -> np.ndarray:
        found = np.minimum(np.searchsorted(self.own, tokens.hashes), max(len(self.own) - 1, 0))
        out = tokens.endings + N_OWN + 1
        if len(self.own):
            out = np.where(self.own[found] == tokens.hashes, found + 1, out)
        out[tokens.hashes == END] = 0
        return out


def features(tokens: Tokens) -> np.ndarray:
    """The bucket of each feature for each token, as rows of one joint table."""
    n = len(tokens.hashes)
    place = np.arange(n) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
    back = {}
    for k in {k for shape in SHAPES for k in shape}:
        back[k] = np.full(n, START)
        back[k][k:] = tokens.hashes[: max(n - k, 0)]
        back[k][place < k] = START + np.uint64(k)
    out = np.empty((len(SHAPES), n), np.int64)
    for f, shape in enumerate(SHAPES):
        joint = np.zeros(n, np.uint64)
        for k in shape:
            joint = mix(joint + back[k])
        out[f] = (joint % np.uint64(BUCKETS)).astype(np.int64) + f * BUCKETS
    return out


def is_training(share: int = 10) -> Column:
    """Rows to learn from: those whose id's CRC-32 isn't divisible by ``share``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share != 0, F.lit(True))


def count_words(rows: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; each batch adds up its own words first."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = find_tokens(batch)
        words, at, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
        arrays = [pa.array(words.view(np.int64)), pa.array(tokens.endings[at]), pa.array(n)]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "ending", "n"])

    counted = map_batches(rows, count, "word long, ending long, n long")
    return write_and_read(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def summarise(words: DataFrame) -> Counts:
    """The parts of the counts that every task holds: FREQUENT words and N_CLASSES classes at most."""
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    own = np.sort([h for h in hashes[: N_OWN + 1] if h != END][:N_OWN]).astype(np.uint64)
    own_list = [int(w) for w in own.view(np.int64)]
    kind = F.col("ending") + N_OWN + 1
    for k, word in enumerate(own_list):
        kind = F.when(F.col("word") == word, k + 1).otherwise(kind)
    kind = F.when(F.col("word") == int(END.view(np.int64)), 0).otherwise(kind)
    total, distinct = np.zeros(N_CLASSES), np.zeros(N_CLASSES)
    for row in words.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[row["kind"]], distinct[row["kind"]] = row["n"], row["words"]
    order = np.argsort(hashes)
    return Counts(hashes[order], n[order], own, total, distinct, int(total.sum()), int(distinct.sum()))


def joint_counts(rows: DataFrame, counts) -> np.ndarray:
    """How often each bucket stood before each class, over all texts.

    Every task counts into one table of fixed size. Tables are added up FAN_IN at a time, in as
    many rounds as there are tasks to join, and only the last table reaches the driver.
    """

    def count(batches):
        table = np.zeros(len(SHAPES) * BUCKETS * N_CLASSES, np.int64)
        for batch in batches:
            tokens = find_tokens(batch)
            kinds = counts.value.classes(tokens)
            for f in features(tokens):
                table += np.bincount(f * N_CLASSES + kinds, minlength=len(table))
        part = TaskContext.get().partitionId()
        cells = [table[k : k + PART * N_CLASSES].tobytes() for k in range(0, len(table), PART * N_CLASSES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(cells), pa.int32()), pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.binary())],
            names=["task", "part", "cells"],
        )

    def add(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in tables["cells"])
        return pa.table({
            "task": pa.array([tables["task"][0].as_py() // FAN_IN], pa.int32()),
            "part": tables["part"][:1], "cells": pa.array([total.tobytes()], pa.binary()),
        })

    tables, schema = rows.mapInArrow(count, "task int, part int, cells binary"), "task int, part int, cells binary"
    tasks = rows.rdd.getNumPartitions()
    while True:
        tables = tables.groupBy("part", F.floor(F.col("task") / FAN_IN)).applyInArrow(add, schema)
        if tasks <= FAN_IN:
            break
        tasks = -(-tasks // FAN_IN)
    cells = {r["part"]: np.frombuffer(r["cells"], np.int64) for r in tables.collect()}
    empty = np.zeros(PART * N_CLASSES, np.int64)
    parts = [cells.get(k, empty) for k in range(len(SHAPES) * BUCKETS // PART)]
    return np.concatenate(parts).reshape(-1, N_CLASSES)


def log_ratios(joint: np.ndarray, class_total: np.ndarray) -> np.ndarray:
    """What each bucket says about each class; little-seen buckets say little."""
    chance = (class_total + 0.5) / (class_total + 0.5).sum()
    seen = joint.sum(axis=1, keepdims=True)
    return np.log((joint + PRIOR * chance) / ((seen + PRIOR) * chance)).astype(np.float32)


def class_logits(buckets: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of all classes for each token; the last row of ``weights`` is the classes' own."""
    out = np.broadcast_to(weights[-1], (buckets.shape[1], N_CLASSES)).copy()
    for f, bucket in enumerate(buckets):
        out += ratios[bucket] * weights[f]
    return out


def _update(rows: DataFrame, counts, ratios, weights: np.ndarray) -> np.ndarray:
    """One update from all these texts: every task adds up slopes and curvatures of the likelihood."""

    def slopes(batches):
        slope, curve = np.zeros_like(weights, np.float64), np.zeros_like(weights, np.float64)
        for batch in batches:
            tokens = find_tokens(batch)
            kinds, buckets = counts.value.classes(tokens), features(tokens)
            for at in range(0, len(kinds), PART):
                here = buckets[:, at : at + PART]
                p = np.exp(class_logits(here, ratios.value, weights))
                p /= p.sum(axis=1, keepdims=True)
                miss = -p
                miss[np.arange(len(p)), kinds[at : at + PART]] += 1
                spread = p * (1 - p)
                for f, bucket in enumerate(here):
                    said = ratios.value[bucket]
                    slope[f] += np.einsum("ij,ij->j", miss, said)
                    curve[f] += np.einsum("ij,ij,ij->j", spread, said, said)
                slope[-1] += miss.sum(axis=0)
                curve[-1] += spread.sum(axis=0)
        cell = pa.array(np.arange(weights.size), pa.int32())
        yield pa.RecordBatch.from_arrays([cell, pa.array(slope.ravel()), pa.array(curve.ravel())], names=["cell", "slope", "curve"])

    sums = rows.mapInArrow(slopes, "cell int, slope double, curve double").groupBy("cell")
    step = np.zeros(weights.size)
    for row in sums.agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).collect():
        step[row["cell"]] = row["slope"] / (row["curve"] * len(SHAPES) + 10.0)
    return (weights + np.clip(step, -1, 1).reshape(weights.shape)).astype(np.float32)


def _score(batch: pa.RecordBatch, counts: Counts, ratios: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """A row for each text with the sums over its frequent words, and a row for each other word of it."""
    tokens = find_tokens(batch)
    kinds, buckets = counts.classes(tokens), features(tokens)
    model = np.empty(len(kinds))
    share = np.log10(counts.class_total + 0.1 * (counts.class_words + 1))
    for at in range(0, len(kinds), PART):
        logits, kind = class_logits(buckets[:, at : at + PART], ratios, weights), kinds[at : at + PART]
        top = logits.max(axis=1)
        all_classes = np.log(np.exp(logits - top[:, None]).sum(axis=1)) + top
        model[at : at + PART] = (logits[np.arange(len(kind)), kind] - all_classes) / np.log(10) - share[kind]
    found = np.minimum(np.searchsorted(counts.words, tokens.hashes), max(len(counts.words) - 1, 0))
    known = counts.words[found] == tokens.hashes if len(counts.words) else np.zeros(len(kinds), bool)
    n = np.where(known, counts.counts[found] if len(counts.words) else 0, 0)
    seen = np.where(known, np.log10(n + 0.1), 0.0)
    first = tokens.first[:-1]
    row = np.repeat(np.arange(len(first)), np.diff(tokens.first))
    rare = np.flatnonzero(~known)
    order = rare[np.lexsort((tokens.hashes[rare], row[rare]))]
    new = np.flatnonzero(np.r_[True, (row[order[1:]] != row[order[:-1]]) | (tokens.hashes[order[1:]] != tokens.hashes[order[:-1]])][: len(order)])
    times = np.diff(np.r_[new, len(order)])
    m = len(new)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first) if len(first) else values[:0]

    def both(a: np.ndarray, b: np.ndarray | None) -> pa.Array:
        return pa.concat_arrays([pa.array(a), pa.array(b) if b is not None else pa.nulls(m, pa.array(a).type)])

    arrays = [
        both(tokens.keys, tokens.keys[row[order[new]]]),
        pa.concat_arrays([batch.column("doc_id"), pa.nulls(m, pa.int64())]),
        both(np.diff(tokens.first), times),
        both(sums(known.astype(np.int64)), None),
        both(sums(seen), None),
        both(sums(model), None),
        pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(tokens.hashes[order[new]].view(np.int64))]),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=["key", "doc_id", "n", "known", "seen", "model", "word"])


def score_likelihood(docs: DataFrame, training: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the class model and under single-word counts.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Words have A-Z
    in lower case, and a text's end is a token. ``training`` is a condition on doc_id that says
    which rows to learn from; by default those whose id's CRC-32 isn't divisible by 10, and those
    without an id. A null or empty text is its end alone. Repeated rows are scored, and learned
    from, as often as they occur. Without training rows, every word is equally unlikely.

    The most frequent words' counts are sent to every task. Other words are joined with theirs,
    one row for each word of a text.
    """
    context = docs.sparkSession.sparkContext
    training = is_training() if training is None else training
    rows = texts(docs, id_col, text_col)
    learned = rows.where(training)
    words = count_words(learned)
    summary = summarise(words)
    counts = context.broadcast(summary)
    ratios = context.broadcast(log_ratios(joint_counts(learned, counts), summary.class_total))
    chance = (summary.class_total + 0.5) / (summary.class_total + 0.5).sum()
    weights = np.vstack([np.full((len(SHAPES), N_CLASSES), 0.4), np.log(chance)]).astype(np.float32)
    part = F.pmod(F.xxhash64("doc_id", F.lit(UPDATES)), F.lit(UPDATES))
    for k in range(UPDATES):
        weights = _update(learned.where(part == k), counts, ratios, weights)

    schema = "key long, doc_id long, n long, known long, seen double, model double, word long"
    scored = write_and_read(map_batches(rows, lambda b: _score(b, counts.value, ratios.value, weights), schema), "text-scores")
    rare = scored.where("word IS NOT NULL").select("key", "word", "n")
    count = F.coalesce("count", F.lit(0))
    rare = rare.join(words.select("word", F.col("n").alias("count")), "word", "left").groupBy("key").agg(
        F.sum(F.col("n") * F.log10(count + 0.1)).alias("rare_seen"), F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("rare_known")
    )
    whole = scored.where("word IS NULL").drop("word")
    # Equal rows share a key, so each has the sums of all of them.
    copies = whole.groupBy("key").agg(F.count("*").alias("copies"))
    rare = rare.join(copies, "key").select(
        "key", (F.col("rare_seen") / F.col("copies")).alias("rare_seen"), (F.col("rare_known") / F.col("copies")).cast("long").alias("rare_known")
    )
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    return whole.join(rare, "key", "left").select(
        "doc_id",
        (~training).alias("held_out"),
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(summary.total).cast("long").alias("train_tokens"),
        (seen - F.col("n") * float(np.log10(summary.total + 0.1 * (summary.distinct + 1)))).alias("base_score"),
        (seen + F.col("model")).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, a tenth of which are held out."""
    return score_likelihood(read(spark, data_dir, "documents"))
