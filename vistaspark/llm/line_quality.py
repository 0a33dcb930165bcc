"""Scoring text quality with a linear-chain conditional random field over lines.

Every line is good or bad. The field sees a line's own measures and those of the lines beside
it, and how likely neighbouring lines are to agree. Forward-backward gives each line's
probability of being good, and a text's score is their mean weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, texts
from vistaspark.llm.words import find_words, mix, runs

SAMPLE_DOCS = 4000
STEPS = 120
RUN = 5
N_FEATURES = 11


@dataclass
class LineField:
    """Weights of a line being good, and the gain from neighbouring lines being alike."""

    weights: np.ndarray
    stay: np.ndarray


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(chars, np.uint8)] = 1
    return table


CLASSES = [
    _class(bytes(range(65, 91))),
    _class(bytes(range(97, 123)) + bytes(range(0xC3, 0xE0))),
    _class(b"0123456789"),
    _class(b"#*$%&|<>=_~^\\{}[]@+/"),
    _class(b"!?"),
    _class(b".,;:'\"()-"),
]


def line_features(texts_: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line and its neighbours, its length, and each text's first line.

    An empty text has one empty line.
    """
    words = find_words(texts_, fold_case=True)
    data, bounds = words.data[: words.bounds[-1]], words.bounds
    breaks = np.flatnonzero(data[bounds[0] :] == 10) + bounds[0]
    first = np.arange(len(words) + 1) + np.searchsorted(breaks, bounds)
    starts = np.empty(first[-1], np.int64)
    ends = np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = bounds[:-1], breaks + 1
    inner[:] = True
    inner[first[1:] - 1] = False
    ends[first[1:] - 1], ends[inner] = bounds[1:], breaks
    length = ends - starts

    total = np.zeros(len(data) - bounds[0] + 1, np.int32)
    counts = []
    for table in CLASSES:
        np.cumsum(table[data[bounds[0] :]], dtype=np.int32, out=total[1:])
        counts.append(total[ends - bounds[0]] - total[starts - bounds[0]])
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words = b - a
    same = np.zeros(len(words.hashes) + 1, np.int64)
    np.cumsum(np.r_[False, words.hashes[1:] == words.hashes[:-1]][: len(words.hashes)], out=same[1:])
    again = np.zeros(len(words.hashes) + 1, np.int64)
    np.cumsum(_repeated(words), out=again[1:])

    chars, per_word = np.maximum(length, 1), np.maximum(n_words, 1)
    own = np.stack(
        [
            np.log1p(n_words) / 5, n_words == 0, *(4 * c / chars for c in counts), (length - n_words) / per_word / 10,
            2 * (same[b] - same[a]) / per_word, 2 * (again[b] - again[a]) / per_word,
        ], axis=1,
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = after[first[1:] - 1] = 0
    return np.hstack([np.ones((len(own), 1), np.float32), own, before, after]), np.maximum(length, 1), first


def _repeated(words) -> np.ndarray:
    """For each word, whether the run of words that starts with it occurs elsewhere in its text."""
    out = np.zeros(len(words.hashes), bool)
    all_runs = runs(words.hashes, RUN)
    row = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(words.first))
    keys = all_runs ^ mix(row[: len(all_runs)] + np.uint64(1))
    inside = row[: len(all_runs)] == row[RUN - 1 :] if len(all_runs) else np.zeros(0, bool)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = out[order[:-1][same]] = True
    out[: len(inside)] &= inside
    return out


def marginals(gain: np.ndarray, stay: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of agreeing with the line before it, per state.

    ``gain`` is each line's own score for good over bad. All texts step through their lines together.
    """
    n_lines = np.diff(first)
    order = np.argsort(-n_lines, kind="stable")
    at, sizes = first[:-1][order], n_lines[order]
    link = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    own = np.stack([np.ones(len(gain)), np.exp(np.clip(gain, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    forward, backward = own.copy(), np.ones_like(own)
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts with more than t lines
    for t in range(1, steps):
        k = at[: active[t]] + t
        step = (forward[k - 1] @ link) * own[k]
        forward[k] = step / step.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        k = at[: active[t]] + t
        step = (own[k] * backward[k]) @ link.T
        backward[k - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    inner = np.setdiff1d(np.arange(len(gain)), first[:-1])
    pair = forward[inner - 1][:, :, None] * link * (own[inner] * backward[inner])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return good, pair[:, [0, 1], [0, 1]]


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, quality: np.ndarray) -> LineField:
    """Raise the likelihood of all lines having their text's label, by gradient steps of adapted size.

    Texts count alike, however many lines they have. Without texts of both labels all weights
    stay 0, which scores every text 0.5.
    """
    field = LineField(np.zeros(features.shape[1] if len(features) else 1 + 3 * N_FEATURES), np.zeros(2))
    if len(set(quality.tolist())) < 2:
        return field
    n_lines = np.diff(first)
    label, weight = np.repeat(quality, n_lines), np.repeat(1 / n_lines, n_lines) / len(n_lines)
    inner = np.setdiff1d(np.arange(len(label)), first[:-1])
    alike = np.stack([label[inner] == 0, label[inner] == 1], axis=1)
    theta = np.zeros(len(field.weights) + 2)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        good, agree = marginals(features @ theta[:-2], theta[-2:], first)
        slope = np.r_[features.T @ (weight * (label - good)), weight[inner] @ (alike - agree)] - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-2], theta[-2:])


def score_texts(texts_: pa.Array, field: LineField) -> np.ndarray:
    """Length-weighted mean probability of a text's lines being good."""
    features, length, first = line_features(texts_)
    good, _ = marginals(features @ field.weights, field.stay, first)
    return np.clip(np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1]), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS) -> LineField:
    """A field learned from at most ``max_docs`` whole labelled texts, taken by a hash of the id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1). Rows with nulls teach nothing.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_docs)
    )
    sample = texts(docs).join(F.broadcast(picked), "doc_id").where("text IS NOT NULL")
    rows = sample.select("text", "quality").orderBy(F.xxhash64("text")).toArrow()
    column = rows["text"].combine_chunks()
    return fit(*line_features(column), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score, 0 to 1, of every text. A null text counts as empty and is scored as one empty line."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = score_texts(batch.column("text"), field) if batch.num_rows else np.zeros(0)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return map_batches(texts(docs, id_col, text_col), score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that aren't held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, field).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
