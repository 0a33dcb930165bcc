"""The prefix trie against a plain one built from whole sequences."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vistaspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def made_up_turns() -> list[tuple]:
    """Made-up conversations: few different turns, so that many beginnings are shared, with odd rows among them."""
    rng = random.Random(3)
    rows = []
    for conv in range(240):
        for turn in range(rng.choice((1, 2, 3, 3, 5, 9))):
            rows.append((conv * 7 % 241, turn, rng.choice(("user", "user", None)), rng.choice(("a", "a", "bé漢", "", None)), 1, "x"))
    rows += [(500 + k, t, "user", "same words", 1, "x") for k in range(40) for t in range(3)]
    rows += [(900, t, "user", str(t // 50), 1, "x") for t in range(150)] + [(901, t, "user", str(t // 50), 1, "x") for t in range(120)]
    rows += [(3, None, "system", "first of all", None, None), (4, 0, "user", "a", 1, "x"), (4, 0, "user", "a", 1, "x"), (None, 1, "user", "lost", 1, "x")]
    return rows


def plain_trie(rows: list[tuple], more: tuple[int, ...] = ()) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(t)) for c, t in turns.items()} | {c: () for c in more}
    nodes = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes[path[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in nodes:
        if path:
            children[path[:-1]] += 1
    for path, members in nodes.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(members) - 1) * len(path[-1][1]) if path else 0
    return {
        (min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(c for c in m if len(paths[c]) == len(p)))).encode()).hexdigest())
        for p, m in nodes.items()
    }


@pytest.mark.parametrize("range_bytes", [64, 1 << 10, 1 << 24])
def test_trie_equals_plain_one(spark, range_bytes):
    # Turns of one conversation with the same number must be equal here: their order is by digest.
    rows = made_up_turns()
    members = spark.createDataFrame([(3,), (7777,), (7777,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), members, range_bytes).collect()
    assert len(found) == len(plain_trie(rows, (7777,)))
    assert {tuple(r) for r in found} == plain_trie(rows, (7777,))


def test_trie_of_nothing_and_of_one(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    alone = prefix_trie(empty, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 1, 0, 1, 0)]
