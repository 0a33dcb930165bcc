"""Importance resampling against a plain version over whole lists."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from vistaspark.llm.ngram_buckets import ngram_buckets
from vistaspark.llm.target_resampling import draw_like_target, kth_key

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["The", "cat", "naïve", "漢字", "x1", "of", "RUN", "a" * 127, "b" * 128, "c" * 129, "é" * 300, "to", "be", "or"]
    prose = [" ".join(rng.choices(words, k=rng.choice((0, 1, 2, 19, 20, 60)))) for _ in range(150)]
    return [*prose, *prose[:9], None, "", " -- ", "a-b_c", "Z" * 70_000 + " end", "one,two\nthree"]


def test_buckets_of_runs():
    column = pa.array(made_up_texts(), pa.string())
    for texts in (column, column.slice(3, 40), column.slice(0, 0), pa.array([None, None], pa.string())):
        buckets, rows, n_words = ngram_buckets(texts, 10_000)
        for i, text in enumerate(texts.to_pylist()):
            assert n_words[i] == features(text)[0]
            assert sorted(buckets[rows == i]) == sorted(features(text)[1])


def plain_draw(docs: list[tuple], target: list) -> dict:
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = float(corpus.total()), float(wanted.total())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in corpus}
    rows, able = {}, []
    for doc, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [doc, len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[: 5 * len(able) // 100], 1):
        rows[doc][4] = rank
    return rows


def test_draw_equals_plain_one(spark):
    docs = [(7 * k % 1009, text) for k, text in enumerate(made_up_texts() * 4)]
    target = ["the cat or the naïve cat", None, "to be or to be"]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, key string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = draw_like_target(table, wanted).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: list(r) for r in found} == plain_draw(docs, target)
    assert sum(r["rank"] is not None for r in found) > 5


def test_draw_with_repeated_rows_and_without_any(spark):
    same = " ".join(["word"] * 30)
    table = spark.createDataFrame([(1, same)] * 50 + [(None, same)] * 50, "doc_id long, text string")
    wanted = spark.createDataFrame([], "text string")
    assert sorted(r["rank"] for r in draw_like_target(table, wanted).collect() if r["rank"]) == [1, 2, 3, 4, 5]
    assert draw_like_target(table.where("false"), wanted).count() == 0


def test_kth_key_of_many_equal_ones(spark):
    rows = spark.range(3000).selectExpr("struct(id % 7 AS place, false AS no_id, id % 100 AS id, 0L AS n_features) AS key")
    keys = sorted((k % 7, False, k % 100, 0) for k in range(3000))
    for k in (1, 2, 1500, 2999, 3000):
        assert kth_key(rows, k) == keys[k - 1]
