"""Word and shingle hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a run of bytes other than space and tab to carriage return. Hashes are 64-bit,
equal for words that differ only in the case of A-Z when ``fold_case`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C13
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def _codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """Words of a text column: hash, start and end byte of each, and each row's first word.

    Row i has the bytes ``data[bounds[i]:bounds[i + 1]]`` and the words
    ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds.astype(np.int64)


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of all rows. Works through pieces of about 1 MB, so its memory is that of the result."""
    data, bounds = utf8(texts)
    codes = _codes(fold_case)
    hashes, starts, ends = [], [], []
    at, stop = int(bounds[0]), int(bounds[-1])
    while at < stop:
        to = _cut(data, bounds, min(at + PIECE, stop), stop)
        part = data[at:to]
        up, down = _powers(max(PIECE * 2, 1 << (to - at).bit_length()))
        space = SPACE[part]
        breaks = np.empty(len(part) + 1, bool)
        breaks[0] = breaks[-1] = True
        breaks[1:-1] = space[:-1]
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        breaks[inner] = True
        begin = np.flatnonzero(breaks[:-1] & ~space)
        breaks[1:-1] = space[1:]
        breaks[inner] = True
        end = np.flatnonzero(breaks[1:] & ~space) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * down[begin]))
        starts.append(begin + at)
        ends.append(end + at)
        at = to
    if hashes:
        joined = [np.concatenate(x) for x in (hashes, starts, ends)]
    else:
        joined = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    return Words(data, bounds, *joined, np.searchsorted(joined[1], bounds))


def _cut(data: np.ndarray, bounds: np.ndarray, to: int, stop: int) -> int:
    """The first end of a row or white space at or after ``to``, where no word is cut."""
    row_end = min(stop, int(bounds[min(np.searchsorted(bounds, to), len(bounds) - 1)]))
    while to < row_end:
        space = SPACE[data[to : min(to + 4096, row_end)]]
        if space.any():
            return to + int(space.argmax())
        to += len(space)
    return row_end


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct runs of one text; a shorter text is one run of all its words."""
    if 0 < len(hashes) < length:
        return runs(hashes, len(hashes))
    return np.unique(runs(hashes, length))
