"""Jobs that run again: on a table already filled, in another session, or with settings that don't fit."""

from __future__ import annotations

import datetime as dt

import pytest
from vistaspark.plans import detection_jobs, file_jobs

FILES = "path string, modificationTime timestamp, length long, content binary"
BROKEN = b"no image at all"  # made up for the test


def test_files_are_written_in_a_second_session(spark, sf0001):
    first = file_jobs.write_images(spark, sf0001).count()
    assert file_jobs.write_images(spark.newSession(), sf0001).count() == first > 0


def test_summary_leaves_out_reports_of_unknown_runs(spark, scratch):
    spark.createDataFrame([(1, 11, 0)], "run_id long, cascade_id long, min_neighbors int").write.parquet(scratch + "/detector_runs.parquet")
    when = dt.datetime(2026, 3, 1)
    reports = [(1, 1, "a", "c", when, when, [(0, 0, 9, 9)]), (2, 7, "a", "c", when, when, [(0, 0, 9, 9)])]
    spark.createDataFrame(
        reports,
        "detection_id long, run_id long, origin string, camera string, detected_at timestamp, received_at timestamp, "
        "faces array<struct<x int, y int, width int, height int>>",
    ).write.parquet(scratch + "/detections.parquet")
    assert [tuple(r) for r in detection_jobs.run_summary(spark, scratch).collect()] == [(1, 11, 0, 1, 1, 1, 1)]
