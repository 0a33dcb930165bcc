"""Encoding texts into the pieces of a SentencePiece model by a streaming Viterbi search.

A model trained by merging (BPE) encodes a text by joining its characters, best pair first. Two
facts turn that into a search over boundaries: a segmentation is the one that merging gives just
if merging leaves each pair of neighbours in it apart, and every beginning of a text has one such
segmentation. So each boundary keeps one path, as in a search for the highest score, with a test of
neighbours in place of the sum. Unigram models are searched for the highest total score.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vistaspark.llm.frames import map_batches, read, texts

SPACE = "▁"
# Stands for a literal SPACE sign of a text while it is encoded. No valid text has it.
SIGN = "\ud800"
UNKNOWN_PENALTY = 10.0
CACHED = 500_000
# Runs of letters and digits, or of other signs, each with the spaces before it.
WORDS = re.compile(r" *[^\W_¹²³]+| *(?:[^\w \n]|[_¹²³])+|\n| +")


class PieceEncoder:
    """Turns text into the ids of the model's own encoder, and ids back into text.

    ``merges`` tells how the model was trained: by merging pairs, or (False) as a unigram model,
    where the segmentation of the highest total piece score counts. Characters without a piece
    become the pieces of their UTF-8 bytes, so every text can be restored exactly.
    """

    def __init__(self, model: bytes, merges: bool = True):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        normal = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in normal}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        # Every beginning of a piece, with the id and score of those that are pieces themselves.
        self.prefixes = {p[:k]: (-1, 0.0) for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - UNKNOWN_PENALTY
        self.text_of = np.full(sp.get_piece_size(), b"", object)
        for piece, (i, _) in self.pieces.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.text_of[i] = bytes([byte])
        # Where no piece goes on after a word's end, words can be searched one by one.
        self.words_apart = all(len(WORDS.findall(p.replace(SPACE, " "))) == 1 for p in self.pieces)
        self.known: dict[str, bytes] = {}
        self.merges = merges
        self.apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbours gives just these two; ``left`` may be empty."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > CACHED:
                self.apart.clear()
            found = self.apart[left, right] = self._merge(left + right) == [p for p in (left, right) if p]
        return found

    def _merge(self, text: str) -> list[str]:
        """Join the pair that makes the best piece, the first of equals, until no pair makes one."""
        parts = list(text)
        none = (-1, -math.inf)
        scores = [self.pieces.get(a + b, none)[1] for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -math.inf:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            for at in (k - 1, k):
                if 0 <= at < len(scores):
                    scores[at] = self.pieces.get(parts[at] + parts[at + 1], none)[1]
        return parts

    def search(self, text: str) -> list[int]:
        """Piece ids of a text in which spaces are written as ``SPACE``.

        Scores and back pointers are kept for the characters since the last boundary that every
        surviving path shares. Once this window is full, the best paths to all open ends, which
        lie at most one longest piece ahead, are followed back to where they meet; the ids up to
        there are final, and the window moves on. It grows only while the paths stay apart.
        """
        out: list[int] = []
        n, longest, get, unknown = len(text), self.longest, self.prefixes.get, self.unknown
        window = 4 * longest
        size = min(n, window + 2 * longest) + 1
        score, start, piece = [-math.inf] * size, [0] * size, [-1] * size
        score[0] = 0.0
        done, full, merges, before = 0, window, self.merges, ""
        apart = self.apart.get
        for i in range(n):
            if i - done == full:
                met = self._meeting(start, i - done, min(i - done + longest, n - done + 1))
                out += self._ids(text, done, start, piece, met)
                before = text[done + start[met] : done + met] if met else before
                done += met
                full = max(window, i - done + longest)
                for kept, empty in ((score, -math.inf), (start, 0), (piece, -1)):
                    del kept[:met]
                    kept += [empty] * (full + longest + 1 - len(kept))
                start = [s - met for s in start]
            here = i - done
            base = score[here]
            last = text[done + start[here] : i] if here else before
            single = False
            for j in range(i + 1, min(i + longest, n) + 1):
                found = get(text[i:j])
                if found is None:
                    break
                if found[0] >= 0:
                    at = j - done
                    single = single or j == i + 1
                    if merges:
                        if score[at] < 0 and (apart((last, text[i:j])) or self.stay_apart(last, text[i:j])):
                            score[at], start[at], piece[at] = 0.0, here, found[0]
                    elif base + found[1] > score[at]:
                        score[at], start[at], piece[at] = base + found[1], here, found[0]
            if not single and (score[here + 1] < 0 if merges else base + unknown > score[here + 1]):
                score[here + 1], start[here + 1], piece[here + 1] = 0.0 if merges else base + unknown, here, -1
        return out + self._ids(text, done, start, piece, n - done)

    @staticmethod
    def _meeting(start: list[int], here: int, end: int) -> int:
        """The last boundary that the best paths to ``here`` and to all open ends after it share."""
        ends = {here} | {start[k] for k in range(here + 1, end) if 0 < start[k] < here}
        while len(ends) > 1:
            last = max(ends)
            ends.discard(last)
            ends.add(start[last])
        return ends.pop()

    def _ids(self, text: str, done: int, start: list[int], piece: list[int], end: int) -> list[int]:
        """The ids of the best path from the window's first character to ``end``."""
        path: list[int] = []
        while end > 0:
            if piece[end] < 0:
                char = text[done + start[end]]
                path += [self.bytes[b] for b in reversed((SPACE if char == SIGN else char).encode())]
            else:
                path.append(piece[end])
            end = start[end]
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        All paths meet between words, so a word's ids don't depend on its neighbours and are
        remembered. What is remembered is bounded and changes no result.
        """
        if not text:
            return b""
        text = " " + text.replace(SPACE, SIGN)
        words = WORDS.findall(text) if self.words_apart else [text]
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > CACHED:
                self.known.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    found[k] = self.known.get(word) or array("i", self.search(word.replace(" ", SPACE))).tobytes()
                    self.known[word] = found[k]
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first."""
        return b"".join(self.text_of[ids]).decode("utf-8", "replace")[1:]


@lru_cache(1)
def _encoder(model: bytes, merges: bool) -> PieceEncoder:
    return PieceEncoder(model, merges)


def encode_pieces(docs: DataFrame, model: bytes, merges: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text: doc_id, n_pieces, pieces, and whether decoding them restores the text.

    One row per input row. A null or empty text has no pieces. Other columns are ignored.
    ``model`` is the content of a SentencePiece model file with byte pieces; set ``merges`` to
    False for a unigram model. Ids equal those of the library, but a literal ``▁`` stays one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(shared.value, merges)
        rows = [t or "" for t in batch.column("text").to_pylist()]
        coded = [encoder.encode(t) for t in rows]
        ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
        flat = np.frombuffer(b"".join(coded), np.int32)
        same = [encoder.decode(flat[a:b]) == t for a, b, t in zip(ends[:-1], ends[1:], rows, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(ends, flat), pa.array(same)],
            names=["doc_id", "n_pieces", "pieces", "restored"],
        )

    return map_batches(texts(docs, id_col, text_col), encode, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids."""
    return encode_pieces(read(spark, data_dir, "documents"), read_model())
