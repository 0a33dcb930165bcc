"""Finding credentials in texts, weak ones only where their complementary parts stand nearby.

Some patterns are telling alone: an assignment to a name like ``password``, an access
identifier with its fixed prefix, a long hexadecimal run. Others are not: any long mixed
string could be a secret key, and a user name or a host is harmless alone. Such weak parts are
reported when the interval around one holds a part that completes it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, texts
from vistaspark.sources.shipping import ship_package
from vistaspark.sources.tables import bound_batches

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/=]{32,}")
USER = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+_.@-]{2,}""", re.I | re.A)
ENDPOINT = re.compile(
    r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.:-]{4,}""", re.I | re.A
)
# Parts that complete each other. Each weak kind needs one of the kinds listed here nearby.
COMPLETED_BY = {
    "key": ("access", "user", "endpoint"),
    "user": ("assign", "key"),
    "endpoint": ("assign", "access", "key"),
}
SCOPE = 200

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Spans that are reported wherever they stand, each kind from left to right."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def weak_spans(text: str) -> list[Span]:
    """Candidates that mean little alone. A key needs capitals, small letters and digits."""
    mixed = (m for m in LONG.finditer(text) if all(re.search(c, m[0]) for c in ("[A-Z]", "[a-z]", "[0-9]")))
    found = [(m.start(), m.end(), "key") for m in mixed]
    found += [(m.start(), m.end(), "user") for m in USER.finditer(text)]
    return found + [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]


def link(strong: list[Span], weak: list[Span], scope: int = SCOPE) -> list[Span]:
    """Interval join: the weak spans with a complementary span at most ``scope`` characters away.

    Spans of a kind don't overlap, so both their starts and their ends ascend and the nearest
    ones are found by bisection. A weak span inside a strong one is part of it and is left out.
    """
    by_kind: dict[str, list[Span]] = {}
    for span in sorted(strong + weak):
        by_kind.setdefault(span[2], []).append(span)

    def near(kind: str, start: int, end: int, reach: int) -> bool:
        spans = by_kind.get(kind, [])
        k = bisect_left(spans, start - reach, key=lambda s: s[1])
        return k < len(spans) and spans[k][0] <= end + reach

    return [
        (start, end, kind)
        for start, end, kind in weak
        if not any(near(k, start + 1, end - 1, 0) for k in ("assign", "access", "hex"))
        and any(near(k, start, end, scope) for k in COMPLETED_BY[kind])
    ]


def find_secrets(text: str | None, scope: int = SCOPE) -> tuple[list[Span], list[Span]]:
    """Strong spans and linked weak spans of a text, each (start, end, kind) in code points."""
    if not text:
        return [], []
    strong = strong_spans(text)
    return strong, link(strong, weak_spans(text), scope)


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then by kind in the order of ``KINDS``."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _scan(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for text in batch.column("text").to_pylist():
        strong, linked = find_secrets(text)
        kinds = [s[2] for s in strong]
        digest = hashlib.sha256(describe(strong).encode()).hexdigest()
        rows.append((*(kinds.count(k) for k in KINDS[:3]), len(linked), digest, describe(strong + linked)))
    columns = list(zip(*rows, strict=True)) or [()] * 6
    types = [pa.int64()] * 4 + [pa.string()] * 2
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"]
    arrays = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and spans of the credentials in every text.

    One row per input row. A null or empty text has no spans: counts of 0, an empty ``spans``
    and the digest of an empty string. Other columns of the input are ignored.
    """
    return map_batches(
        texts(docs, id_col, text_col),
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string",
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every credential replaced by ``mark``; null texts stay null."""
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([_mask(t, mark) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))


def _mask(text: str | None, mark: str) -> str | None:
    if not text:
        return text
    out, at = [], 0
    strong, linked = find_secrets(text)
    for start, end, _ in sorted(strong + linked):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read(spark, data_dir, "documents"))
