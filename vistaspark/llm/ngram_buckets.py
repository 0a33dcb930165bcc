"""Hash buckets of all runs of one to three words in whole Arrow text columns.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. A
run's words are joined by one space, and its bucket is the CRC-32 of its UTF-8 bytes modulo the
number of buckets. CRC-32 is linear: the value of two joined strings follows from those of the
parts and the length of the second, so each byte is read once however many runs it is part of.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from vistaspark.llm.words import utf8

FULL = np.uint32(0xFFFFFFFF)
SHORT = 128  # lengths that one table look-up covers
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@lru_cache(1)
def _bytes() -> np.ndarray:
    """The change that each byte makes to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _apply(table: np.ndarray, crc: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Look up the four bytes of each value in a table of four times 256 entries that begins ``at``."""
    return (
        table[at + (crc & 255)]
        ^ table[at + 256 + ((crc >> 8) & 255)]
        ^ table[at + 512 + ((crc >> 16) & 255)]
        ^ table[at + 768 + (crc >> 24)]
    )


@lru_cache(1)
def _shifts() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that move a CRC-32 over 0 to 127 bytes, and over 128, 256, 512 and so on."""
    each = [(np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()]
    for _ in range(SHORT):
        each.append(_bytes()[each[-1] & 255] ^ (each[-1] >> 8))
    far = [each.pop()]
    while len(far) < 24:
        far.append(_apply(far[-1], far[-1]))
    return np.concatenate(each), far


def shift(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 part of strings that other strings of these lengths follow."""
    near, far = _shifts()
    out = _apply(near, crc, (lengths % SHORT) * 1024)
    for k, table in enumerate(far):
        if not (lengths >> (k + 7)).any():
            break
        longer = np.flatnonzero((lengths >> (k + 7)) & 1)
        out[longer] = _apply(table, out[longer])
    return out


def _word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word; the words advance together, one byte at a time."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = starts[order], lengths[order]
    n_long = int(np.searchsorted(-size, -SHORT))
    state = np.full(len(order), FULL)
    for j in range(int(size[n_long]) if n_long < len(size) else 0):
        stop = int(np.searchsorted(-size, -j))
        now = state[n_long:stop]
        state[n_long:stop] = _bytes()[(now ^ data[begin[n_long:stop] + j]) & 255] ^ (now >> 8)
    state ^= FULL
    for i in range(n_long):
        state[i] = zlib.crc32(data[begin[i] : begin[i] + size[i]])
    out = np.empty_like(state)
    out[order] = state
    return out


def ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run, the row of each run, and the number of words of each row."""
    data, bounds = utf8(texts)
    data, bounds = _LOWER[data[bounds[0] : bounds[-1]]], bounds - bounds[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    first = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    words = _word_crcs(data, starts, lengths)
    run, found, rows = words, [words], [row]
    for n in (2, 3):
        if len(words) < n:
            break
        spaced = run[:-1] ^ FULL
        spaced = _bytes()[(spaced ^ np.uint32(0x20)) & 255] ^ (spaced >> 8) ^ FULL
        run = shift(spaced, lengths[n - 1 :]) ^ words[n - 1 :]
        together = row[: len(run)] == row[n - 1 :]
        found.append(run[together])
        rows.append(row[: len(run)][together])
    return np.concatenate(found) % np.uint32(n_buckets), np.concatenate(rows), np.diff(first)
