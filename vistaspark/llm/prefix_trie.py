"""The tree of shared beginnings of conversations: what many of them have in common is stored once.

A conversation is a path of turns, and every distinct beginning of one is a node. Sorted by
their paths, conversations with a common beginning stand side by side, so the shared length of
neighbours tells where they part. Joining neighbours from the deepest such edge to the
shallowest, with a union-find, builds the tree from its leaves; each join makes or widens a
branching node. Every range of the sorted paths grows its own trees. Only the nodes that reach
over the edge of a range are partial, and one small aggregation completes them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.llm.frames import write_and_read
from vistaspark.sources.shipping import ship_package

STEP = 16  # bytes of a turn's digest
RANGE_BYTES = 16 << 20
IDS_PER_ROW = 1 << 15
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node string, parent_node string"
)
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row for each conversation: conv_id, its turns' digests in a row, and their texts' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            F.col("turn").alias("turn"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
            F.length(text).cast("long").alias("n_chars"),
        ).alias("turn"),
    )
    if members is not None:
        ids = members.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    # Written first: dealing by ranges reads its input twice, and only digests shall be read again.
    rows = write_and_read(rows.where("conv_id IS NOT NULL"), "turn-digests")
    whole = rows.repartitionByRange("conv_id").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return whole.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("t", lambda x: x["digest"]), "")).alias("path"),
        F.transform("t", lambda x: x["n_chars"]).alias("lengths"),
    )


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[bool, dict]]:
    """Rows of sorted batches, each with whether it starts a new value of ``key``."""
    last = None
    for batch in batches:
        for row in batch.to_pylist():
            yield row[key] != last, row
            last = row[key]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of conversations with equal turns joined into few rows, so that a much copied one stays small."""

    def packed() -> pa.RecordBatch:
        out = held["row"] | {"n": len(held["ids"]), "ids": ",".join(map(str, held["ids"]))}
        return pa.RecordBatch.from_pylist([out], PACKED)

    held: dict = {}
    for new, row in _runs(batches, "path"):
        if held and (new or len(held["ids"]) == IDS_PER_ROW):
            yield packed()
            held = {}
        if not held:
            held = {"row": row, "ids": []}
        held["ids"].append(row["conv_id"])
    if held:
        yield packed()


PACKED = pa.schema(
    [("path", pa.binary()), ("lengths", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]
)
DISTINCT = pa.schema(
    [("path", pa.binary()), ("lengths", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct path; its ids pass through the hash and are never held together."""
    first, n, running, ready = None, 0, None, []
    for new, row in _runs(batches, "path"):
        if new:
            if first:
                ready.append(first | {"n": n, "ends": running.hexdigest()})
            if len(ready) == 1024:
                yield pa.RecordBatch.from_pylist(ready, DISTINCT)
                ready = []
            first, n, running = {k: row[k] for k in ("path", "lengths", "conv_id")}, 0, sha256()
        running.update(("" if new else ",").encode() + row["ids"].encode())
        n += row["n"]
    if first:
        ready.append(first | {"n": n, "ends": running.hexdigest()})
    if ready:
        yield pa.RecordBatch.from_pylist(ready, DISTINCT)


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns that two paths begin with in common."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def _open_names(path: bytes, depth: int) -> list[str]:
    """Names, equal in all ranges, of the nodes along a path down to a depth."""
    names, running = [], md5()
    for level in range(depth + 1):
        running.update(path[(level - 1) * STEP : level * STEP] if level else b"")
        names.append(running.hexdigest())
    return names


def grow(rows: list[dict], before: int, after: int) -> pa.RecordBatch:
    """The nodes over one range of sorted distinct paths.

    ``before`` and ``after`` are the turns that the first and last path share with their
    neighbours outside the range, -1 without one. A node that reaches outside has a name, and
    its counts are this range's share: those of all ranges add up to the whole.
    """
    m = len(rows)
    paths, lengths = [r["path"] for r in rows], [r["lengths"] for r in rows]
    columns = {name: array("q") for name in ("conv_id", "depth", "parent", *COUNTS)}
    ends: dict[int, str] = {}
    left_names = _open_names(paths[0], before)
    right_names = _open_names(paths[-1], after)
    names: dict[int, str] = {}

    def new_node() -> int:
        for column in columns.values():
            column.append(-1)
        return len(columns["depth"]) - 1

    # For each component, under its first path: its top node and that one's depth, and sums over its paths.
    top = [len(p) // STEP for p in paths]
    node = [new_node() for _ in range(m)]
    for i, row in enumerate(rows):
        ends[node[i]] = row["ends"]
    last = list(range(m))
    n, smallest = [r["n"] for r in rows], [r["conv_id"] for r in rows]
    children, saved, leaves = [0] * m, [0] * m, [1] * m
    if after == top[-1]:
        leaves[-1] = 0
    above = list(range(m))

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    def began_earlier(i: int, depth: int) -> bool:
        return i == 0 and depth <= before

    def finish(i: int, depth: int, parent: int) -> None:
        """Write a component's top node and the unbranched ones over it, down to just below a depth."""
        at, kids = node[i], children[i]
        for level in range(top[i], depth, -1):
            if level:
                saved[i] += (n[i] - (not began_earlier(i, level))) * lengths[i][level - 1]
            if began_earlier(i, level):
                names[at] = left_names[level]
            elif last[i] == m - 1 and level <= after:
                names[at] = right_names[level]
            up = new_node() if level > depth + 1 else parent
            values = (smallest[i], level, up, n[i], kids, leaves[i], saved[i])
            for column, value in zip(columns.values(), values, strict=True):
                column[at] = value
            at, kids = up, int(not began_earlier(i, level))

    edges = [shared_turns(paths[i - 1], paths[i]) for i in range(1, m)]
    for k in sorted(range(m - 1), key=lambda k: -edges[k]):
        a, b, depth = find(k), k + 1, edges[k]
        if top[a] > depth:
            joint = new_node()
            finish(a, depth, joint)
            node[a], top[a], children[a] = joint, depth, int(not began_earlier(a, depth + 1))
        elif last[a] == a:  # a whole conversation that others continue
            leaves[a] = 0
        finish(b, depth, node[a])
        above[b], last[a] = a, last[b]
        n[a], smallest[a] = n[a] + n[b], min(smallest[a], smallest[b])
        children[a], leaves[a], saved[a] = children[a] + 1, leaves[a] + leaves[b], saved[a] + saved[b]
    finish(0, -1, -1)

    parents = columns.pop("parent")
    found = {name: pa.array(column, pa.int64()) for name, column in columns.items()}
    found["parent_conv_id"] = pa.array([None if p < 0 else columns["conv_id"][p] for p in parents], pa.int64())
    found["ends_sha256"] = pa.array([ends.get(k) for k in range(len(parents))], pa.string())
    found["node"] = pa.array([names.get(k) for k in range(len(parents))], pa.string())
    found["parent_node"] = pa.array([names.get(p) for p in parents], pa.string())
    order = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([found[name] for name in order], names=order)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("previous", "first", "last", "next"))
        shared = [
            (-1 if p is None else shared_turns(p, a), -1 if q is None else shared_turns(b, q))
            for p, a, b, q in zip(*columns, strict=True)
        ]
        both = [pa.array([s[k] for s in shared], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("range"), *both], names=["range", "before", "after"])


def _forests(edges: dict[int, tuple[int, int]]):
    """Grows the trees of each range; a task reads the ranges one after another."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for new, row in _runs(batches, "range"):
            if new and held:
                yield grow(held, *edges[held[0]["range"]])
                held = []
            held.append(row)
        if held:
            yield grow(held, *edges[held[0]["range"]])

    return over


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns go by ``turn``, null first; those with the same number go by a digest
    of role and text. Null roles and texts count as empty, repeated rows as repeated turns. Rows
    without a conv_id belong to no conversation and are left out. ``members`` may name (by conv_id)
    conversations that can have no turns: they end at the root. Other columns are ignored, and
    without any conversation there are no nodes.

    Returns conv_id (the smallest of those that begin so), depth in turns, parent_conv_id,
    n_convs, n_children, n_leaves below (itself if it has no children), saved_tokens (code points
    that need not be stored again, here and below) and ends_sha256 of the ascending,
    comma-joined ids of the conversations that end here.

    A conversation is held in one row of 16 bytes and a number for each turn; texts are hashed
    where they are read. Equal conversations are counted before they are sorted.
    """
    ship_package(turns.sparkSession)
    packed = _paths(turns, members).sortWithinPartitions("path", "conv_id").mapInArrow(
        _pack, "path binary, lengths array<long>, conv_id long, n long, ids string"
    )
    distinct = packed.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _digest, "path binary, lengths array<long>, conv_id long, n long, ends string"
    )
    distinct = write_and_read(distinct, "distinct-conversations")
    size = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    n_ranges = max(turns.sparkSession.sparkContext.defaultParallelism, -(-size // range_bytes))
    ranges = distinct.repartitionByRange(n_ranges, "path").withColumn("range", F.spark_partition_id())
    ranges = write_and_read(ranges, "conversation-ranges")

    # Two paths for each range, and then two numbers.
    ends = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    side_by_side = ends.selectExpr(
        "range", "first", "last", "lag(last) OVER (ORDER BY range) AS previous", "lead(first) OVER (ORDER BY range) AS next"
    )
    edges = {r[0]: (r[1], r[2]) for r in side_by_side.mapInArrow(_neighbours, "range int, before long, after long").collect()}
    sorted_ranges = ranges.repartitionByRange(n_ranges, "range").sortWithinPartitions("range", "path")
    nodes = write_and_read(sorted_ranges.mapInArrow(_forests(edges), NODE_SCHEMA), "conversation-nodes")

    sums = [F.sum(c).alias(c) for c in COUNTS]
    named = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums,
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_node").alias("parent_node"),
    )
    named = write_and_read(named, "joined-nodes")
    parents = named.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("node IS NULL AND parent_node IS NOT NULL").drop("parent_conv_id", "node")
    complete = nodes.where("node IS NULL AND parent_node IS NULL").drop("node")
    found = complete.unionByName(named.drop("node").unionByName(below).join(parents, "parent_node", "left"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", *COUNTS,
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
