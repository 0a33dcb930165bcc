"""Finding test items inside documents by MinHash containment search.

Items are partitioned by size. An item's sketch is its smallest shingle hashes, and its size
class says how many: so many that a document with the wanted share of the item's shingles must
have one of the sketch. Every shingle of a document is looked up in the sketches, however long
the document is, and each candidate is then verified by counting the item's shingles in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, texts, write_and_read
from vistaspark.llm.words import find_words, runs, shingles

WORDS = 5
SHARE = 80
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22


@dataclass
class Index:
    """Sketches and shingles of a block of items; arrays of pairs are sorted by their hash."""

    lengths: tuple[int, ...]
    sketch: np.ndarray
    sketch_item: np.ndarray
    seen: np.ndarray
    sets: list[np.ndarray]
    ids: np.ndarray


def sketch_size(n: int, share: int) -> int:
    """Hashes that an item of n shingles needs so that none of its matches is missed.

    A text with ``share`` percent of them lacks at most n - ceil(share * n / 100), so one more
    than that can't all be missing. Items of a size class, from one power of two to the next,
    take as many as the largest of the class.
    """
    top = (1 << n.bit_length()) - 1
    return min(n, top - -(-share * top // 100) + 1)


def build_index(items: pa.Table, words: int, share: int) -> Index:
    found = find_words(items["text"], fold_case=True)
    sets, sketches, lengths, ids = [], [], set(), []
    for i, item in enumerate(items["item_id"].to_pylist()):
        hashes = found.hashes[found.first[i] : found.first[i + 1]]
        if len(hashes):
            lengths.add(min(words, len(hashes)))
            sets.append(shingles(hashes, words))
            sketches.append(sets[-1][: sketch_size(len(sets[-1]), share)])
            ids.append(item)
    flat = np.concatenate([*sketches, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return Index(tuple(sorted(lengths)), flat[order], owner[order], seen, sets, np.array(ids, object))


def search(batch: pa.RecordBatch, index: Index, share: int) -> pa.RecordBatch:
    """All pairs of a document and an item whose shingles it has to the wanted share."""
    found = find_words(batch.column("text"), fold_case=True)
    ids = batch.column("doc_id").to_pylist()
    out: list[tuple] = []
    for length in index.lengths:
        flat = runs(found.hashes, length)
        maybe = np.flatnonzero(index.seen[flat >> np.uint64(64 - _FILTER_BITS)])
        left = np.searchsorted(index.sketch, flat[maybe])
        hit = maybe[index.sketch[np.minimum(left, len(index.sketch) - 1)] == flat[maybe]]
        rows = np.searchsorted(found.first, hit, "right") - 1
        hit_in = hit + length <= found.first[rows + 1]
        for row in np.unique(rows[hit_in]):
            own = np.unique(flat[found.first[row] : found.first[row + 1] - length + 1])
            a = np.searchsorted(index.sketch, own)
            b = np.searchsorted(index.sketch, own, "right")
            items = {int(k) for x, y in zip(a[b > a], b[b > a], strict=True) for k in index.sketch_item[x:y]}
            for k in sorted(items):
                both = np.count_nonzero(np.isin(index.sets[k], own, assume_unique=True))
                if 100 * both >= share * len(index.sets[k]):
                    out.append((ids[row], index.ids[k], both, len(index.sets[k])))
    columns = list(zip(*out, strict=True)) or [()] * 4
    names = ["doc_id", "item_id", "n_shared", "n_item"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def find_contaminated(
    docs: DataFrame,
    items: DataFrame,
    words: int = WORDS,
    share: int = SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Pairs (doc_id, item_id) where a document has ``share`` percent of an item's distinct shingles.

    Shingles are runs of ``words`` words, A-Z in lower case; a shorter item is one shingle of all
    its words. Items without words match nothing, and neither do null or empty documents.
    n_shared and n_item count the item's shingles in the document and in all. A row repeated on
    either side repeats its pairs. Items are read in blocks of about 4 MB of text, each of which
    every task holds while it scans the documents; documents are never shuffled.
    """
    queries = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    total = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + total // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    rows, found = texts(docs, id_col, text_col), None
    for k in range(n_blocks):
        index = docs.sparkSession.sparkContext.broadcast(build_index(queries.where(block == k).toArrow(), words, share))
        pairs = map_batches(
            rows,
            lambda batch, index=index: search(batch, index.value, share),
            "doc_id long, item_id long, n_shared long, n_item long",
        )
        found = pairs if found is None else found.unionByName(pairs)
    return found


def keep_clean(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold none of the items. Rows without an id stay."""
    found = find_contaminated(docs, items, id_col=id_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(write_and_read(found, "contaminated"), id_col, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
