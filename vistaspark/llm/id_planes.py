"""Token ids as byte or bit planes: encoding documents, writing the ids, and reading them back.

Ids are stored in blocks of a fixed number. A block's ids are transposed, so that all lowest
bytes (or bits) stand together, then all next ones, and each such plane is compressed alone:
high planes are nearly constant and almost vanish. A chunk holds the blocks of some whole
documents and the index needed to read any of them. Chunks are rows of Parquet files, which
every store that Spark writes to can hold and whose commit leaves no halves of failed tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from vistaspark.llm.frames import read, slices, texts
from vistaspark.llm.words import utf8
from vistaspark.sources.tables import work_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
CACHED = 400_000
CHUNK_SCHEMA = (
    "part int, chunk int, first_id long, doc_ids array<long>, lengths array<long>, "
    "bits boolean, block_ids int, planes array<binary>"
)
# Classes of bytes, as tables for bytes.translate.
_SPACE = bytes(b == 0x20 for b in range(256))
_LINE_END = bytes(b == 0x0A for b in range(256))
_LETTER = bytes(chr(b).isalpha() and b < 0x80 for b in range(256))
_VISIBLE = bytes(0x20 < b < 0x80 for b in range(256))
# Those that surely begin no white-space character, and ASCII ones that no word joins with the letter before them.
_NO_SPACE = bytes(b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256))
_AFTER_LETTER = bytes(b < 0x80 and not chr(b).isalpha() and b != ord("'") for b in range(256))
# A space and then no other white space.
_SPACED_WORD = re.compile(rb" [\x21-\xc1\xc3-\xe0\xe4-\xff]+").fullmatch


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids, lowest first."""
    import zstandard

    matrix = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(matrix, axis=1, bitorder="little").T, axis=1)
    else:
        planes = matrix.T
    compressor = zstandard.ZstdCompressor(level=level)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """The n ids of a block."""
    import zstandard

    raw = zstandard.ZstdDecompressor()
    matrix = np.stack([np.frombuffer(raw.decompress(p), np.uint8) for p in planes])
    if bits:
        matrix = np.packbits(np.unpackbits(matrix, axis=1, count=n).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(matrix.T).view("<u4").ravel()


def find_borders(data: bytes, rows: np.ndarray, added: list[tuple[int, int]]) -> np.ndarray:
    """Where UTF-8 text can be cut so that a byte-level tokenizer gives its parts the ids it gives the whole.

    Such a tokenizer joins a space only with the word after it, and ends a word after its last
    letter. A single line end between two words stands alone. ``rows`` are borders too, and so are
    both ends of each added token; nothing inside one is.
    """
    space, line_end, letter, visible, no_space, after_letter = (
        np.frombuffer(data.translate(table), bool)
        for table in (_SPACE, _LINE_END, _LETTER, _VISIBLE, _NO_SPACE, _AFTER_LETTER)
    )
    cut = np.zeros(len(data) + 1, bool)
    cut[: len(data) - 1] = space[:-1] & no_space[1:]
    cut[1:-1] |= letter[:-1] & after_letter[1:]
    cut[2:-1] |= visible[:-2] & line_end[1:-1] & visible[2:]
    for start, end in added:
        cut[start + 1 : end] = False
        cut[[start, end]] = True
    cut[rows] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once while it is remembered."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # The library looks for added tokens before it looks for words, and takes the longest.
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode words, many in one text: each that begins with a space begins a token that does."""
        spaced = list(filter(_SPACED_WORD, words))
        others = list(filterfalse(_SPACED_WORD, words))
        joined = [b"".join(spaced[k : k + 256]).decode() for k in range(0, len(spaced), 256)]
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(coded), np.uint32)
        raw, cuts = flat.tobytes(), [*(4 * np.flatnonzero(self.starts_word[flat])).tolist(), 4 * len(flat)]
        self.known.update((w, raw[a:b]) for w, a, b in zip(spaced, cuts[:-1], cuts[1:], strict=True))
        alone = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, array("I", one.ids).tobytes()) for w, one in zip(others, alone, strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as 32-bit integers.

        Once too many words are remembered, those not met since the last time are forgotten.
        """
        if len(self.known) > CACHED:
            self.known, self.older = {}, self.known
        data, bounds = utf8(texts)
        data, bounds = data[bounds[0] : bounds[-1]].tobytes(), bounds - bounds[0]
        if not len(data):
            return [b""] * len(texts)
        rows = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        cuts = find_borders(data, bounds, [m.span() for a, b in rows for m in self.added.finditer(data, a, b)])
        offsets = pa.py_buffer(cuts.astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        again = [w for w in new if w in self.older]
        self.known.update((w, self.older[w]) for w in again)
        self._learn([w for w in new if w not in self.older])
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, ends, raw = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(cuts, bounds)].tolist()
        raw = memoryview(raw)
        return [bytes(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _chunk_row(part: int, chunk: int, first: int, docs: list, coded: list[bytes], bits: bool) -> pa.RecordBatch:
    flat = np.frombuffer(b"".join(coded), np.uint32)
    planes = [p for at in range(0, len(flat), BLOCK_IDS) for p in to_planes(flat[at : at + BLOCK_IDS], bits)]
    row = {
        "part": part, "chunk": chunk, "first_id": first, "doc_ids": docs, "lengths": [len(c) // 4 for c in coded],
        "bits": bits, "block_ids": BLOCK_IDS, "planes": planes,
    }
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.int32(),
             pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row)
    )


def write_ids(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, bits: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending order of doc_id.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file. A null text counts as
    empty and has the end id alone; null document ids come first. Texts are sorted before they
    are encoded, so that only texts are shuffled and each is encoded once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        chunk = first = held = 0
        ids: list = []
        coded: list[bytes] = []
        for batch in batches:
            for rows in slices(batch):
                ready = encoder.encode(rows.column("text"))
                for doc, one in zip(rows.column("doc_id").to_pylist(), ready, strict=True):
                    ids.append(doc)
                    coded.append(one + end)
                    held += len(coded[-1]) // 4
                    if held >= CHUNK_IDS:
                        yield _chunk_row(part, chunk, first, ids, coded, bits)
                        chunk, first, held, ids, coded = chunk + 1, first + held, 0, [], []
        if ids:
            yield _chunk_row(part, chunk, first, ids, coded, bits)

    ordered = texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(folder)


def chunk_ids(planes: list[bytes], n: int, block_ids: int, bits: bool) -> np.ndarray:
    """All ids of a chunk."""
    each = 32 if bits else 4
    blocks = [
        from_planes(planes[k * each : (k + 1) * each], min(block_ids, n - k * block_ids), bits)
        for k in range(-(-n // block_ids))
    ]
    return np.concatenate([*blocks, np.zeros(0, np.uint32)]).astype("<u4")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum([0, *row["lengths"]])
            raw = chunk_ids(row["planes"], int(ends[-1]), row["block_ids"], row["bits"]).tobytes()
            crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["part"]] * len(crcs), pa.int32()),
                    pa.array(ends[:-1] + row["first_id"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array(crcs, pa.int64()),
                ],
                names=["doc_id", "part", "within", "n_tokens", "ids_crc32"],
            )


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read written ids back: for each document the ids before it, its number of ids, and their CRC-32."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(folder)
    # One row for each file, summed from the index alone.
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = W.Window.orderBy("part").rowsBetween(W.Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = chunks.mapInArrow(_digests, "doc_id long, part int, within long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe them as read back."""
    folder = work_dir(spark, "token-ids")
    write_ids(read(spark, data_dir, "documents"), read_tokenizer(), folder)
    return read_digests(spark, folder)
