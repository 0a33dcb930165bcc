"""Exact similarity join of texts by the Jaccard similarity of their shingle sets.

The join is size-aware. Small sets are found through fixed-size subsets of their first shingles,
which few unlike sets have in common; large ones, which have too many subsets, through the
inverted lists of their first shingles. Measured costs say where small ends.

The shingles of a set are ordered by how many sets have them, rarest first, so that what many
unlike texts have in common comes last. With a similarity of at least t, two sets share at least t
times the larger size. So k of the shared shingles are among the first size - ceil(t * size) + k of
each. The smaller set shares a still larger part of itself, 2t / (1 + t), and its first ones are fewer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, slices, texts, write_and_read
from vistaspark.llm.words import find_words, mix, shingles
from vistaspark.operators.clusters import connected_components

WORDS = 4
PERCENT = 85
SKETCH = 8
COUNTERS = 1 << 20
BLOCK = 1 << 16
NO_OWNER = -(1 << 63)  # not 0, which a document's id can be


def least_shared(size, percent: int):
    """Shingles that a set of this size must share with any similar set."""
    return -(-percent * size // 100)


def _wanted(size, percent: int):
    """Shared shingles that the first filter looks for: about as many as may differ."""
    return size - least_shared(size, percent) + 1


def _deal(sets: dict[int, np.ndarray], n_buckets: int) -> tuple[dict[int, int], np.ndarray, list[bytes], list[bytes]]:
    """Deal shingles of some sets to buckets, where those of all sets meet.

    A shingle that several of these sets share is settled here: each of them counts it, and just
    one entry without an owner tells the bucket of it. So a very frequent shingle sends one entry
    for each batch, however many sets have it. Returns the settled counts, and the buckets used
    with the shingles and owners for each.
    """
    keys = np.array(list(sets), np.int64)
    flat = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(keys)), [len(x) for x in sets.values()])
    order = np.argsort(flat)
    flat, owner = flat[order], owner[order]
    start = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]][: len(flat)])
    times = np.diff(np.r_[start, len(flat)])
    settled = np.bincount(owner[np.repeat(times > 1, times)], minlength=len(keys))
    flat, to = flat[start], np.where(times > 1, NO_OWNER, keys[owner[start]] if len(keys) else NO_OWNER)

    bucket = (mix(flat) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    flat, to = (flat[order] >> np.uint64(32)).astype(np.uint32), to[order]
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    hashes, owners = ([x[cuts[b] : cuts[b + 1]].tobytes() for b in used] for x in (flat, to))
    return dict(zip(keys.tolist(), settled.tolist(), strict=True)), used, hashes, owners


def _stack(upper: dict[str, pa.Array], lower: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows with only the first columns, then rows with only the others."""
    n, m = len(next(iter(upper.values()))), len(next(iter(lower.values())))
    columns = {k: pa.concat_arrays([v, pa.nulls(m, v.type)]) for k, v in upper.items()}
    columns |= {k: pa.concat_arrays([pa.nulls(n, v.type), v]) for k, v in lower.items()}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


DEALT = "bucket int, hashes binary, owners binary"


def _dealt(used: np.ndarray, hashes: list[bytes], owners: list[bytes]) -> dict[str, pa.Array]:
    return {
        "bucket": pa.array(used, pa.int32()),
        "hashes": pa.array(hashes, pa.binary()),
        "owners": pa.array(owners, pa.binary()),
    }


def _describe(batch: pa.RecordBatch, words: int, percent: int, n_buckets: int) -> pa.RecordBatch:
    """A row for each text with its set's size and hash, and rows that deal first shingles to buckets."""
    found = find_words(batch.column("text"), fold_case=True)
    sizes, low, high = (np.zeros(len(found), np.int64) for _ in range(3))
    firsts: dict[int, np.ndarray] = {}
    for i in range(len(found)):
        own = shingles(found.hashes[found.first[i] : found.first[i + 1]], words)
        sizes[i] = n = len(own)
        low[i], high[i] = np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), np.int64)
        if n:
            firsts[int(low[i])] = own[: n - least_shared(n, percent) + _wanted(n, percent)]
    settled, *dealt = _deal(firsts, n_buckets)
    shared = [settled.get(k, 0) for k in low.tolist()]
    upper = {"doc_id": batch.column("doc_id")}
    upper |= {k: pa.array(v, pa.int64()) for k, v in (("size", sizes), ("low", low), ("high", high), ("shared", shared))}
    return _stack(upper, _dealt(*dealt))


def _deal_whole(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """A row for each whole set with its settled count, and rows that deal all its shingles to buckets."""
    sets = {d: np.frombuffer(h, np.uint64) for d, h in zip(*(batch.column(c).to_pylist() for c in ("doc", "hashes")), strict=True)}
    settled, *dealt = _deal(sets, n_buckets)
    sizes = [len(own) for own in sets.values()]
    upper = {k: pa.array(v, pa.int64()) for k, v in (("doc", settled.keys()), ("shared", settled.values()), ("size", sizes))}
    return _stack(upper, _dealt(*dealt))


def _count_in_bucket(bucket: pa.Table, n_parts: int) -> pa.Table:
    """How many of each set's shingles in this bucket other sets have too, packed for ``n_parts`` sums."""
    hashes = np.frombuffer(b"".join(bucket["hashes"].to_pylist()), np.uint32)
    owners = np.frombuffer(b"".join(bucket["owners"].to_pylist()), np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]
    hashes, owners = hashes[new], owners[new]
    same = hashes[1:] == hashes[:-1]
    keys, counts = np.unique(owners[(np.r_[False, same] | np.r_[same, False]) & (owners != NO_OWNER)], return_counts=True)
    part = keys % n_parts
    used = np.unique(part)
    return pa.table({
        "part": pa.array(used, pa.int32()),
        "owners": pa.array([keys[part == k].tobytes() for k in used], pa.binary()),
        "counts": pa.array([counts[part == k].astype(np.int64).tobytes() for k in used], pa.binary()),
    })


def _sum_counts(part: pa.Table) -> pa.Table:
    owners, counts = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in ("owners", "counts"))
    keys, at = np.unique(owners, return_inverse=True)
    return pa.table({"owner": keys, "found": np.bincount(at, counts, len(keys)).astype(np.int64)})


def _count_shared(dealt: DataFrame, n_buckets: int) -> DataFrame:
    """(owner, found): for each set, how many of the shingles it sent to buckets other sets have too."""
    counts = dealt.where("bucket IS NOT NULL").select("bucket", "hashes", "owners").groupBy("bucket")
    packed = counts.applyInArrow(lambda t: _count_in_bucket(t, n_buckets), "part int, owners binary, counts binary")
    return packed.groupBy("part").applyInArrow(_sum_counts, "owner long, found long")


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits of which every shingle flips one: about as many as the set has shingles, in 64-bit words.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    n_bits = max(64 * SKETCH, 1 << (max(len(hashes), 1) - 1).bit_length())
    flips = np.bincount((mix(hashes) % np.uint64(n_bits)).astype(np.int64), minlength=n_bits)
    return np.packbits((flips & 1).astype(bool), bitorder="little").view(np.uint64)


def fold_sketch(sketch: np.ndarray, n_words: int) -> np.ndarray:
    """The sketch that the same set has with fewer bits. Lengths are powers of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, n_words), axis=0)


def _read_sets(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    """Whole sets with their bit sketches, in full and folded to ``SKETCH`` columns."""
    found = find_words(batch.column("text"), fold_case=True)
    sets = [shingles(found.hashes[found.first[i] : found.first[i + 1]], words) for i in range(len(found))]
    wide = [bit_sketch(own) for own in sets]
    sketch = np.array([fold_sketch(w, SKETCH) for w in wide], np.uint64).reshape(-1, SKETCH)
    bits = [pa.array(sketch[:, k].view(np.int64)) for k in range(SKETCH)]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *bits,
            pa.array([w.tobytes() for w in wide], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary()),
        ],
        names=["doc", "size", *(f"b{k}" for k in range(SKETCH)), "wide", "hashes"],
    )


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """About how many sets have each shingle, in a fixed number of counters.

    Shingles that share a counter count together. Only the order of shingles depends on it, and any
    order gives the same result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                at = np.frombuffer(b"".join(part.column("hashes").to_pylist()), np.uint64) % np.uint64(COUNTERS)
                total += np.bincount(at.astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        blocks = np.arange(0, COUNTERS + 1, BLOCK)
        cuts = np.searchsorted(used, blocks)
        rows = [(used[a:b] % BLOCK, total[used[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        arrays = [pa.array(range(len(rows)), pa.int32())]
        arrays += [pa.array([r[k].astype(np.uint32).tobytes() for r in rows], pa.binary()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(arrays, names=["block", "at", "n"])

    def add_up(block: pa.Table) -> pa.Table:
        at, n = (np.frombuffer(b"".join(block[c].to_pylist()), np.uint32) for c in ("at", "n"))
        total = np.minimum(np.bincount(at.astype(np.int64), n, BLOCK), 0xFFFFFFFF).astype(np.uint32)
        return pa.table({"block": block["block"].slice(0, 1), "total": pa.array([total.tobytes()], pa.binary())})

    counted = sets.select("hashes").mapInArrow(count, "block int, at binary, n binary").groupBy("block")
    found = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    for block, total in counted.applyInArrow(add_up, "block int, total binary").collect():
        found[block] = np.frombuffer(total, np.uint32)
    return found.ravel()





def rarest_first(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return hashes[np.lexsort((hashes, counts[(hashes % np.uint64(len(counts))).astype(np.int64)]))]


def signatures(hashes: np.ndarray, percent: int, small: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is looked up by: pairs of its first shingles up to the size ``small``, else each of them.

    Small sets that a larger one than ``small`` can be similar to have both kinds. The second result
    tells which signatures come first enough for the smaller of two similar sets: it has one of these
    in common with the other set, or if they are of one size, each has.
    """
    n = len(hashes)
    first = n - least_shared(n, percent) + 1
    near = n + -(2 * percent * n) // (100 + percent) + 1
    single = hashes[:first] if n >= least_shared(small + 1, percent) else hashes[:0]
    early = np.arange(len(single)) < near
    if n > small:
        return single, early
    a, b = np.triu_indices(min(first + 1, n), 1)
    pairs = np.sort(np.stack([hashes[a], hashes[b]]), axis=0)
    mixed = mix(pairs[0] * np.uint64(0x9E3779B97F4A7C13) + pairs[1])
    return np.concatenate([single, mixed]), np.concatenate([early, b <= near])


def _list_signatures(batch: pa.RecordBatch, percent: int, small: int, counts: np.ndarray) -> pa.RecordBatch:
    sets = (rarest_first(np.frombuffer(h, np.uint64), counts) for h in batch.column("hashes").to_pylist())
    own = [signatures(s, percent, small) for s in sets]
    rows = pa.array(np.repeat(np.arange(len(own)), [len(keys) for keys, _ in own]))
    keys = pa.array(np.concatenate([*(keys for keys, _ in own), np.zeros(0, np.uint64)]).view(np.int64))
    early = pa.array(np.concatenate([*(early for _, early in own), np.zeros(0, bool)]))
    kept = batch.drop_columns([c for c in ("wide", "hashes") if c in batch.schema.names]).take(rows)
    return pa.RecordBatch.from_arrays([keys, early, *kept.columns], names=["key", "early", *kept.schema.names])


def choose_boundary(sets: DataFrame, percent: int, counts: Broadcast) -> int:
    """The largest size at which looking up pairs costs less than scanning lists, over size classes.

    A scan reads a list for each first shingle; how long lists are is measured per class of sizes,
    of which there are at most 64. Pairs cost one entry each, as hardly any unlike sets share one.
    """
    singles = map_batches(sets.select("size", "hashes"), lambda b: _list_signatures(b, percent, 0, counts.value), "key long, early boolean, size long")
    classes = singles.groupBy(F.length(F.bin("size")).alias("bits")).agg(
        F.count("*").alias("entries"), F.approx_count_distinct("key").alias("lists")
    )
    length = {r["bits"]: r["entries"] / max(r["lists"], 1) for r in classes.collect()}
    small = 0
    for bits in sorted(length):
        for size in range(1 << (bits - 1), 1 << min(bits, 12)):
            first = size - least_shared(size, percent) + 1
            if first * (first + 1) / 2 > first * (1 + length[bits]):
                return small
            small = size
    return small


def _may_be_similar(percent: int) -> Column:
    """No similar pair fails this: sets differ in at least as many shingles as their sketches in bits."""
    differ = sum((F.bit_count(F.col(f"a.b{k}").bitwiseXOR(F.col(f"b.b{k}"))) for k in range(SKETCH)), F.lit(0))
    # With d differing shingles the similarity is (a + b - d) / (a + b + d).
    total = F.col("a.size") + F.col("b.size")
    return (100 * (total - differ) >= percent * (total + differ)) & (
        100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    )


def _sketches_allow(a: np.ndarray, b: np.ndarray, total: int, percent: int) -> bool:
    """Whether sets of ``total`` shingles together can be similar; no similar pair fails this."""
    n_words = min(len(a), len(b))
    differ = int(np.bitwise_count(fold_sketch(a, n_words) ^ fold_sketch(b, n_words)).sum())
    return 100 * (total - differ) >= percent * (total + differ)


def _are_similar(a: np.ndarray, b: np.ndarray, total: int, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (total - both)


def _keep_pairs(
    pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray, int, int], bool], percent: int
) -> DataFrame:
    """The pairs (u, v) that pass a test of this column of both sets. Only sets of a pair are shuffled."""
    left = sets.select(F.col("doc").alias("u"), F.col("size").alias("m"), F.col(column).alias("x"))
    right = sets.select(F.col("doc").alias("v"), F.col("size").alias("n"), F.col(column).alias("y"))
    right = right.join(pairs.select("v"), "v", "left_semi")

    def passing(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("x", "y", "m", "n")), strict=True)
        keep = [test(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), m + n, percent) for x, y, m, n in rows]
        return batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(left, "u").join(right, "v").select("u", "v", "m", "n", "x", "y")
    return map_batches(both, passing, "u long, v long")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole sets are similar.

    Full sketches, a small part of the sets' size, first settle most pairs of large sets. Pairs are
    written before each step: while they are few, Spark then sends them to the sets, not the reverse.
    """
    pairs = _keep_pairs(write_and_read(pairs, "set-pairs"), sets, "wide", _sketches_allow, percent)
    return _keep_pairs(write_and_read(pairs, "likely-pairs"), sets, "hashes", _are_similar, percent)


def similar_groups(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The connected group of every document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case, or all its
    words as one run if there are fewer. Two documents are linked if ``100 * intersection >=
    percent * union``. component_id is the smallest doc_id reachable through links, its own
    included. Documents without words (null and empty texts too) are linked with nothing. Every
    input row gives a row; rows that repeat a doc_id count as one document, and a row without a
    doc_id gets the group of its equals, if any.

    No group is gathered in one place and no group's pairs are all formed. Equal sets are merged
    first. Sets that share too few shingles with any others leave next. The rest are first compared
    with one hub for each list of sets with a common signature; only pairs that hubs have not
    joined already, directly or through others, are then compared one by one.
    """
    members, equal, sets = _sets_with_partners(docs, words, percent, id_col, text_col)
    labels = _join_sets(sets, percent)
    known = equal.select("low", "high", F.col("doc_id").alias("node")).join(labels, "node", "left")
    known = known.select("low", "high", F.coalesce("label", "node").alias("label"))
    return members.join(known, ["low", "high"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def similar_links(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """All links between documents with different sets, and the documents that each end stands for.

    The first table has u < v, the smallest doc_id of either set; the second has doc_id and node, the
    smallest doc_id with the same set, for every document with words. Sets, links and odd rows are those
    of ``similar_groups``. Equal documents are all linked with each other and aren't listed as pairs.
    """
    members, equal, sets = _sets_with_partners(docs, words, percent, id_col, text_col)
    links = _verify(_pairs(_meetings(_entries(sets, percent)[0], percent)), sets, percent)
    nodes = equal.select("low", "high", F.col("doc_id").alias("node"))
    return links, members.where("size > 0").join(nodes, ["low", "high"]).select("doc_id", "node")


def _sets_with_partners(
    docs: DataFrame, words: int, percent: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's set, the distinct sets, and those of them that share enough with others to be similar to one."""
    spark = docs.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(docs, id_col, text_col)
    described = write_and_read(
        map_batches(
            rows,
            lambda b: _describe(b, words, percent, n_buckets),
            f"doc_id long, size long, low long, high long, shared long, {DEALT}",
        ),
        "shingle-sets",
    )
    members = described.where("bucket IS NULL").select("doc_id", "size", "low", "high", "shared")
    equal = members.where("size > 0").groupBy("low", "high", "size").agg(
        F.min("doc_id").alias("doc_id"), F.max("shared").alias("shared")
    )
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    wanted = smallest_partner - F.ceil(smallest_partner * percent / 100) + 1
    found = _count_shared(described, n_buckets).withColumnRenamed("owner", "low")
    candidates = equal.join(found, "low", "left").where(
        (F.col("shared") + F.coalesce("found", F.lit(0)) >= wanted) & F.col("doc_id").isNotNull()
    )
    candidates = write_and_read(candidates.select("doc_id"), "similar-candidates")
    sketch = ", ".join(f"b{k} long" for k in range(SKETCH))
    sets = write_and_read(
        map_batches(
            rows.join(candidates, "doc_id").select("doc_id", "text"),
            lambda b: _read_sets(b, words),
            f"doc long, size long, {sketch}, wide binary, hashes binary",
        ),
        "candidate-sets",
    )
    # Counted over whole sets now: most candidates share too little, and the rest show which are central.
    dealt = map_batches(sets.select("doc", "hashes"), lambda b: _deal_whole(b, n_buckets), f"doc long, shared long, size long, {DEALT}")
    found = _count_shared(dealt, n_buckets).withColumnRenamed("owner", "doc")
    counted = dealt.where("bucket IS NULL").select("doc", "shared", "size").join(found, "doc", "left")
    central = (F.col("shared") + F.coalesce("found", F.lit(0))) / F.col("size")
    counted = counted.select("doc", central.alias("central")).where(F.col("central") * 100 >= percent - 1e-6)
    sets = write_and_read(sets.join(write_and_read(counted, "central-sets"), "doc"), "similar-sets")
    return members, equal, sets


def _join_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) for every set that is similar to another one."""
    entries, carried = _entries(sets, percent)
    # A list without an early entry links nothing.
    hubs = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.count_if("early").alias("early"), F.max_by(F.struct(*carried), F.struct("central", "size", "doc")).alias("hub")
    )
    hubs = hubs.where("n > 1 AND early > 0").select("key", "hub.*")
    near = entries.alias("a").join(hubs.alias("b"), "key").where((F.col("a.doc") != F.col("b.doc")) & _may_be_similar(percent))
    first = write_and_read(_verify(_pairs(near), sets, percent), "hub-links")
    joined = write_and_read(connected_components(first), "hub-groups")

    label = F.coalesce("label", "doc")
    placed = entries.join(joined, entries["doc"] == joined["node"], "left").select("key", "early", *carried, label.alias("label"))
    # Lists that one group has to itself are done.
    mixed = placed.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count_if("early").alias("n"))
    placed = placed.join(mixed.where("least < most AND n > 0").select("key"), "key", "left_semi")
    left = _meetings(placed, percent).where(F.col("a.label") != F.col("b.label"))
    more = _verify(_pairs(left), sets, percent)
    for end in ("u", "v"):
        named = joined.select(F.col("node").alias(end), F.col("label").alias("label"))
        more = more.join(named, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    second = connected_components(more).select(F.col("node").alias("label"), F.col("label").alias("last"))
    # Groups of the second round join whole groups of the first, or sets that had none.
    moved = joined.join(second, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    alone = second.join(joined, second["label"] == joined["node"], "left_anti")
    return moved.unionByName(alone.select(F.col("label").alias("node"), F.col("last").alias("label")))


def _entries(sets: DataFrame, percent: int) -> tuple[DataFrame, list[str]]:
    """Every set's signatures, and the columns that describe the set beside each."""
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))
    small = choose_boundary(sets, percent, counts)
    sketch = [f"b{k}" for k in range(SKETCH)]
    schema = "key long, early boolean, doc long, size long, " + ", ".join(f"{b} long" for b in sketch) + ", central double"
    return map_batches(sets, lambda b: _list_signatures(b, percent, small, counts.value), schema), ["doc", "size", *sketch]


def _meetings(entries: DataFrame, percent: int) -> DataFrame:
    """Entries a and b of different sets with a common signature, the smaller set's being early."""
    early = entries.where("early").alias("a").join(entries.alias("b"), "key")
    return early.where((F.col("a.doc") != F.col("b.doc")) & (F.col("a.size") <= F.col("b.size")) & _may_be_similar(percent))


def _pairs(near: DataFrame) -> DataFrame:
    return near.select(F.least("a.doc", "b.doc").alias("u"), F.greatest("a.doc", "b.doc").alias("v")).distinct()


def keep_one_of_group(
    docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without those that have a similar one with a smaller id in their group.

    ``words`` and ``percent`` say what is similar, as in ``similar_groups``. Rows that repeat an
    id stay or go together, and rows without an id stay.
    """
    groups = similar_groups(docs, words, percent, id_col, text_col)
    others = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(write_and_read(others, "similar-to-kept"), id_col, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_groups(read(spark, data_dir, "documents"))
