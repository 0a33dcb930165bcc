"""Jobs over detection reports and images, on tables small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from vistaspark.functions.columns import IMAGE
from vistaspark.plans import detection_jobs, image_jobs

DAY, NEXT = dt.datetime(2026, 3, 1, 23, 50), dt.datetime(2026, 3, 2, 0, 10)
FACE, TWO = [(0, 0, 10, 10)] * 4, [(0, 0, 10, 10)] * 4 + [(50, 50, 10, 10)] * 5


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Five reports, one of them twice, on two scored images and one that nobody scored."""
    root = str(tmp_path_factory.mktemp("tables"))
    reports = [
        (1, 1, "a", "x", DAY, DAY, FACE),
        (2, 2, "a", "x", NEXT, NEXT, TWO),
        (3, 1, "b", "x", DAY, DAY, [(1, 1, 5, 5)]),
        (4, 2, "b", "y", NEXT, NEXT, None),
        (5, 1, "gone", None, DAY, DAY, FACE),
    ]
    spark.createDataFrame(
        [*reports, reports[1]],
        "detection_id long, run_id long, origin string, camera string, detected_at timestamp, received_at timestamp, "
        "faces array<struct<x:int,y:int,width:int,height:int>>",
    ).write.parquet(root + "/detections.parquet")
    images = [("a", 1, 2, 1, 0, bytes([10, 40])), ("b", 1, 1, 3, 16, bytes([255, 255, 255])), ("new", -1, -1, -1, -1, b"")]
    spark.createDataFrame([(i,) for i in images], f"image {IMAGE.simpleString()}").write.parquet(root + "/images.parquet")
    return root


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_faces_in_latest_reports(spark, tables):
    assert rows(detection_jobs.faces_per_image(spark, tables)) == {("a", True, 2, 2), ("b", True, 2, 0), ("new", False, 0, None)}
    assert rows(detection_jobs.face_count_histogram(spark, tables)) == {(0, 1), (1, 1), (2, 1)}


def test_activity_of_cameras(spark, tables):
    first, second = DAY.date(), NEXT.date()
    want = {("x", first, 2, 2, 5, 1), ("x", second, 1, 1, 9, 2), ("y", second, 1, 1, 0, 0), (None, first, 1, 1, 4, 1)}
    assert rows(detection_jobs.faces_per_camera_day(spark, tables)) == want
    assert rows(detection_jobs.top_cameras_by_faces(spark, tables)) == {(1, "x", 3), (2, "y", 0)}
    assert rows(detection_jobs.approx_distinct_origins_per_camera(spark, tables)) == {("x", 3, 2), ("y", 1, 1)}


def test_runs_that_disagree(spark, tables):
    found = detection_jobs.run_disagreement(spark, tables).collect()
    assert [(r["origin"], r["n_runs"], r["min_faces"], r["max_faces"], r["runs"]) for r in found] == [("a", 2, 1, 2, [1, 2])]


def test_exposure_of_images(spark, tables):
    assert rows(image_jobs.brightness_contrast(spark, tables)) == {("a", 25.0, 15.0, 10, 40), ("b", 255.0, 0.0, 255, 255)}
    assert {r["origin"] for r in image_jobs.low_contrast_images(spark, tables).collect()} == {"b"}
