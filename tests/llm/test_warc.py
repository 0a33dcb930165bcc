"""Archives are written, merged into one index and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from vistaspark.llm import warc
from vistaspark.llm.run_merge import merge_runs


def test_merged_runs_are_sorted():
    rng = random.Random(1)
    for _ in range(500):
        runs = [sorted((rng.randrange(6),) for _ in range(rng.randrange(5))) for _ in range(rng.randrange(9))]
        assert list(merge_runs(runs)) == [(i, j) for _, i, j in sorted((e, i, j) for i, r in enumerate(runs) for j, e in enumerate(r))]


def test_url_keys(spark):
    urls = {
        "https://www.Example.com": "com,example)/",
        "http://a.b.example.org:80/x/Y?q=1#part": "org,example,b,a)/x/Y?q=1",
        "//user@example.org:8080/x": "org,example):8080/x",
        "no url": ")no url",
        None: ")/",
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", warc.url_key("url").alias("key"))
    assert {r["url"]: r["key"] for r in rows.collect()} == urls


def test_round_trip(spark, scratch):
    """Made-up pages: copies, an empty and a null page, line ends that look like a record's, odd URLs and ids."""
    html = ["<p>one</p>", "<p>é漢</p>\r\n\r\nWARC/1.1", "", None, "<p>one</p>", "x" * 300_000]
    rows = [(k * 5 % 97, f"http://h{k % 3}.example.com/{k % 7}", html[k % 6], datetime(2026, 3, 1 + k % 9), "x") for k in range(90)]
    rows += [(200, None, "alone", None, "x"), (None, "http://a b/\r\nc", "<p>one</p>", None, "x"), (None, "", "no id", None, "x"), rows[1]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, time timestamp, file string").repartition(5)
    for min_bytes in (0, 5):
        folder = os.path.join(scratch, f"archive-{min_bytes}")
        runs = warc.write_archives(pages, folder, min_bytes, time_col="time", file_bytes=2000)
        index = warc.capture_index(runs).orderBy("place").collect()
        keys = [(r["url_key"], r["time"], r["page_id"] is not None, r["page_id"] or 0) for r in index]
        assert keys == sorted(keys) and [r["place"] for r in index] == list(range(len(rows)))
        found = warc.read_archives(warc.capture_index(runs), folder).collect()

        want = []
        for page, _, text, *_ in rows:
            data = (text or "").encode()
            same = [p for p, _, t, *_ in rows if (t or "") == (text or "") and p is not None and len(data) >= min_bytes]
            first = min(same, default=page)
            kind = "response" if page == first else "revisit"
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.append((page, len(data), digest, kind, None if page == first else first))
        assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, want))
        for name in os.listdir(folder):
            with gzip.open(os.path.join(folder, name)) as file:
                assert file.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    runs = warc.write_archives(pages, scratch)
    assert warc.read_archives(warc.capture_index(runs), scratch).agg(F.count("*")).first()[0] == 0
