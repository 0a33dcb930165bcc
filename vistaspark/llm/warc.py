"""Web archives: writing captures as WARC records, indexing them in URL order, and reading them back.

Each task writes its pages to files of its own and notes where every record is. These notes,
sorted where they are made, are runs; ranges of URL keys are then merged from all runs, so the
index lists each URL's captures together and in time order. A payload is stored once: later
captures of the same bytes are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import read, slices, write_and_read
from vistaspark.llm.run_merge import merge_runs
from vistaspark.sources.shipping import ship_package
from vistaspark.sources.tables import work_dir

FILE_BYTES = 1 << 30
READ_BYTES = 1 << 27
ROWS_PER_RANGE = 200_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "url_key string, time string, page_id long, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
INDEX = pa.schema(
    [("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)


def url_key(url: str | Column) -> Column:
    """A URL's place in an index: host from the top domain down, then port, path and query.

    Scheme, user, leading www, the default ports and the fragment don't count.
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?:[wW]{3}\d*\.)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?[^/?#:]*(?::(?:80|443)?(?![0-9]))?)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def _record_id(archive: str, page_id: int | None) -> str:
    return f"<urn:capture:{archive}:{'' if page_id is None else page_id}>"


def _record(archive: str, row: dict) -> bytes:
    """One record as a gzip member of its own, so that it can be read alone."""
    payload = row["html"] or b""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Record-ID: {_record_id(archive, row['page_id'])}", f"WARC-Date: {row['time']}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"))
    if row["refers_to"] is None:
        head.append("WARC-Type: response")
    else:
        payload = b""
        head += ["WARC-Type: revisit", f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(archive, row['refers_to'])}"]
    head += [f"WARC-Payload-Digest: {digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    packer = zlib.compressobj(3, wbits=31)
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + http
    return b"".join((packer.compress(raw), packer.compress(payload), packer.compress(b"\r\n\r\n"), packer.flush()))


def _order(row: dict) -> tuple:
    return row["url_key"], row["time"], row["page_id"] is not None, row["page_id"] or 0


def _writer(folder: str, archive: str, file_bytes: int):
    """Writes rows to archive files. A repeated task writes new files, and only its own get into the index."""

    def run(notes: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(sorted(notes, key=_order), INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        out, at, notes = None, 0, []
        for batch in batches:
            for part in slices(batch):
                for row in part.to_pylist():
                    if out is None:
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    record = _record(archive, row)
                    out.write(record)
                    notes.append({k: row[k] for k in ("url_key", "time", "page_id")} | {"file": name, "offset": at, "length": len(record)})
                    at += len(record)
                    if at >= file_bytes:
                        out.close()
                        yield run(notes)
                        out, notes = None, []
        if out is not None:
            out.close()
            yield run(notes)

    return write


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    time_col: str | None = None, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record for each page to ``folder``, and return the records' places in sorted runs.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id is stored in
    full, and so are rows that repeat this id; the others refer to it. Null ids refer to it too, and
    are stored in full where no page with the payload has an id. Null pages are empty payloads. The
    date of a record comes from ``time_col``, and is that of this call without one or where it is null.
    Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    time = F.coalesce(F.date_format(F.col(time_col), "yyyy-MM-dd'T'HH:mm:ss'Z'"), now) if time_col else now
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
        F.sha1(html).alias("digest"), url_key(F.col(url_col).cast("string")).alias("url_key"), time.alias("time"),
    )
    copies = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Read back, it has a known size: Spark sends it to the pages while it is small.
    copies = write_and_read(copies.where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(copies, "digest", "left").withColumn("refers_to", refers_to).drop("first")
    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return write_and_read(marked.mapInArrow(_writer(folder, uuid.uuid4().hex, file_bytes), INDEX_SCHEMA), "archive-runs")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one range of keys in order, merged from the runs that they come from."""
    runs: dict[str, list[dict]] = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            runs[row["file"]].append(row)
    held = list(runs.values())
    keys = [[_order(row) for row in rows] for rows in held]
    for i, run in enumerate(keys):
        # Shuffled blocks of one run may arrive in another order.
        if any(a > b for a, b in zip(run[:-1], run[1:], strict=True)):
            held[i].sort(key=_order)
            run.sort()
    part, ready = TaskContext.get().partitionId(), []
    for place, (i, j) in enumerate(merge_runs(keys)):
        ready.append(held[i][j] | {"range": part, "within": place})
        if len(ready) == 8192:
            yield pa.RecordBatch.from_pylist(ready, MERGED)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, MERGED)


MERGED = INDEX.append(pa.field("range", pa.int32())).append(pa.field("within", pa.int64()))


def capture_index(runs: DataFrame) -> DataFrame:
    """All records by URL key, time and id, with ``place``, which counts them from 0 in this order.

    A range of keys is merged by one task and holds about ``ROWS_PER_RANGE`` records. A URL with
    very many captures fills several ranges.
    """
    n_ranges = max(runs.sparkSession.sparkContext.defaultParallelism, -(-runs.count() // ROWS_PER_RANGE))
    merged = runs.repartitionByRange(n_ranges, "url_key", "time", "page_id").mapInArrow(_merge, INDEX_SCHEMA + ", range int, within long")
    merged = write_and_read(merged, "capture-index")
    sizes = merged.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.selectExpr("range", "sum(n) OVER (ORDER BY range) - n AS before")
    placed = merged.join(F.broadcast(before), "range").withColumn("place", F.col("before") + F.col("within"))
    return placed.drop("range", "within", "before")


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """A record's fields with names in lower case, the HTTP head and the payload."""
    head, block = raw.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    http, payload = block[: int(fields["content-length"])].split(b"\r\n\r\n", 1)
    return fields, http, payload


def _id_of(record_id: str | None) -> int | None:
    last = (record_id or ":>")[:-1].rsplit(":", 1)[1]
    return int(last) if last else None


def _reader(folder: str):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{root}/{row['file']}")
                source.seek(row["offset"])
                fields, http, payload = parse_record(zlib.decompress(source.read(row["length"]), wbits=31))
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                if kind == "response" and (size != len(payload) or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                    raise ValueError(f"damaged record at {row['offset']} of {name}")
                found.append((_id_of(fields["warc-record-id"]), size, digest, kind, _id_of(fields.get("warc-refers-to")), row["place"]))
            columns = zip(*found, strict=True) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORD, strict=True)], schema=RECORD)

    return over


RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
     ("refers_to", pa.int64()), ("place", pa.int64())]
)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record: its page, the size and digest of its full payload, its type and what it refers to.

    Stored payloads are checked against their size and digest. Each task reads about ``READ_BYTES`` of
    the archives from front to back.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // READ_BYTES))
    places = index.select("file", "offset", "length", "place")
    by_file = places.repartitionByRange(n_tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return by_file.mapInArrow(_reader(folder), RECORD_SCHEMA + ", place long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back, each with its place in the capture index."""
    folder = work_dir(spark, "archives")
    return read_archives(capture_index(write_archives(read(spark, data_dir, "pages"), folder)), folder)
