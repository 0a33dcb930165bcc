"""Streaming jobs, stopped and resumed over a growing folder, equal their batch versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from vistaspark.operators import detections as det
from vistaspark.streaming import jobs as sj
from vistaspark.streaming.face_index import FaceIndex


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows, in stored order, as ``parts`` numbered files."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture()
def detections_parts(scratch, sf001):
    staged = _split(os.path.join(sf001, "detections.parquet"), os.path.join(scratch, "staged"), 6)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    return staged, live


def _release(staged, live, upto):
    for path in staged[:upto]:
        target = os.path.join(live, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_dedupe_and_index_survive_restarts(spark, sf001, scratch, detections_parts):
    staged, live = detections_parts
    schema = spark.read.parquet(os.path.join(sf001, "detections.parquet")).schema
    out, ck = os.path.join(scratch, "dedupe"), os.path.join(scratch, "ck-dedupe")
    index, ck2 = FaceIndex(os.path.join(scratch, "index")), os.path.join(scratch, "ck-index")
    for upto in (2, 2, 5, 6):  # the repeated step is a restart with nothing new
        _release(staged, live, upto)
        source = sj.stream_source(spark, live, schema, max_files_per_trigger=1)
        table = sj.stream_dedupe_detections(source, out, ck)
        sj.stream_merge_latest_detections(sj.stream_source(spark, live, schema, 2), index, ck2)
    batch = spark.read.parquet(os.path.join(sf001, "detections.parquet"))
    assert _rows(table.rows(spark).drop("load")) == _rows(det.dedupe_detections(batch))
    assert _rows(index.read(spark)) == _rows(det.merge_latest(batch))
    index.tidy(spark)
    assert index.reports.rows(spark).select("load").distinct().count() == 1
    assert _rows(index.read(spark)) == _rows(det.merge_latest(batch))


def test_late_files_lose_no_reports(spark, sf001, scratch, detections_parts):
    """The newest reports come first, so all others are older than anything seen."""
    staged, live = detections_parts
    schema = spark.read.parquet(os.path.join(sf001, "detections.parquet")).schema
    batch = spark.read.parquet(os.path.join(sf001, "detections.parquet"))
    for path in reversed(staged):
        os.link(path, os.path.join(live, os.path.basename(path)))
        clean = sj.stream_dedupe_detections(sj.stream_source(spark, live, schema), os.path.join(scratch, "clean"), os.path.join(scratch, "ck"))
        counted = sj.stream_faces_per_camera_window(sj.stream_source(spark, live, schema), os.path.join(scratch, "counted"), os.path.join(scratch, "ck2"))
    assert _rows(clean.rows(spark).drop("load")) == _rows(det.dedupe_detections(batch))
    want = sj.window_counts(sj.counted_reports(det.dedupe_detections(batch)))
    assert _rows(sj.window_counts(counted.rows(spark))) == _rows(want)
    final = sj.final_window_counts(counted.rows(spark))
    assert 0 < final.count() < want.count() and set(_rows(final)) < set(_rows(want))


def test_index_filled_by_batch_and_stream(spark, sf001, scratch, detections_parts):
    """Two writers fill one index; a withdrawn run stays out, whoever reports it again."""
    staged, live = detections_parts
    schema = spark.read.parquet(os.path.join(sf001, "detections.parquet")).schema
    batch = spark.read.parquet(os.path.join(sf001, "detections.parquet"))
    index = FaceIndex(os.path.join(scratch, "index"))
    index.merge(spark.read.parquet(*staged[:3]))
    for path in staged[3:]:
        os.link(path, os.path.join(live, os.path.basename(path)))
    sj.stream_merge_latest_detections(sj.stream_source(spark, live, schema, 1), index, os.path.join(scratch, "ck"))
    assert _rows(index.read(spark)) == _rows(det.merge_latest(batch))
    run = batch.groupBy("run_id").count().orderBy("run_id").first()["run_id"]
    index.withdraw(run)
    index.tidy(spark)
    index.merge(batch)
    index.withdraw(run)
    assert _rows(index.read(spark)) == _rows(det.merge_latest(batch.where(F.col("run_id") != run)))
