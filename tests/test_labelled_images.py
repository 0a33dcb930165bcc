"""Jobs that bring boxes to images: redaction and training, on small tables built here."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from vistaspark.functions import udfs
from vistaspark.functions.columns import IMAGE
from vistaspark.operators import training
from vistaspark.plans import label_jobs

MODES = {1: 0, 3: 16, 4: 24}
REPORT = (
    "detection_id long, run_id long, origin string, camera string, detected_at timestamp, received_at timestamp, "
    "faces array<struct<x:int,y:int,width:int,height:int>>"
)
LABEL = "annotation_id long, origin string, x int, y int, width int, height int, label string, annotator string, created_at timestamp"
DAY = datetime(2026, 3, 1)


def stored(spark, folder: str, images: list[tuple], n_files: int = 3):
    """A table of image structs in several files, as jobs read it."""
    path = os.path.join(folder, "images.parquet")
    spark.createDataFrame([(i,) for i in images], f"image {IMAGE.simpleString()}").repartition(n_files).write.parquet(path)
    return spark.read.parquet(path)


def picture(origin: str | None, rng, channels: int = 3, side: int = 40) -> tuple:
    return origin, side, side, channels, MODES[channels], rng.integers(1, 256, side * side * channels, np.uint8).tobytes()


def made_up_scene(rng, face: bool, side: int = 60) -> np.ndarray:
    """A made-up gray image with a bright square: a face if it has two dark bars where eyes are."""
    scene = rng.integers(90, 150, (side, side), np.uint8)
    scene[10:40, 10:40] = rng.integers(180, 230)
    if face:
        scene[16:22, 14:22] = scene[16:22, 28:36] = 30
    return scene


@pytest.fixture(scope="module")
def scenes(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    images = [(f"scene-{k}", 60, 60, 1, 0, made_up_scene(rng, k % 3 > 0).tobytes()) for k in range(120)]
    labels = [(k, f"scene-{k}", 10, 10, 30, 30, "face" if k % 3 else "not_face", "x", DAY) for k in range(120)]
    labels += [(500, "scene-1", -1, 0, 20, 20, "face", "x", DAY), (501, "scene-2", 50, 50, 11, 5, "face", "x", DAY), (502, "scene-1", 10, 10, 30, 30, "face", "y", DAY)]
    return stored(spark, str(tmp_path_factory.mktemp("scenes")), images), spark.createDataFrame(labels, LABEL)


def test_training_needs_both_kinds(scenes):
    windows = training.labelled_windows(*scenes)
    assert training.train(windows.where("face")) is None
    assert training.train(windows.where("false")) is None


def test_negative_crops_take_each_image_once(spark, scratch, monkeypatch):
    """An image isn't copied for each of its boxes, and many crops of it aren't held together."""
    images = [picture("a", np.random.default_rng(1), 1), picture("b", np.random.default_rng(2), 1)]
    stored(spark, scratch, images)
    boxes = [(k, "a", k - 5, 3, 10, 50) for k in range(60)] + [(1, "gone", 1, 1, 5, 5), (2, "a", None, 1, 5, 5), (None, "b", 0, 0, 1, 1)]
    rows = spark.createDataFrame(boxes, "run_id long, origin string, x int, y int, width int, height int")
    monkeypatch.setattr(label_jobs, "false_positive_boxes", lambda *_: rows)
    crops = label_jobs.hard_negative_crops(spark, scratch)
    plan = crops._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 2 and "Generate" not in plan
    levels = np.frombuffer(images[0][5], np.uint8).reshape(40, 40)
    want = {(k, "a", x := max(k - 5, 0), 3, min(k + 5, 40) - x, 37, levels[3:, x : k + 5].tobytes()) for k in range(45)}
    assert {(*tuple(r)[:6], bytes(r["data"])) for r in crops.collect()} == want | {(None, "b", 0, 0, 1, 1, images[1][5][:1])}
    monkeypatch.setattr(udfs, "CROP_BYTES", 1000)
    image = dict(zip(IMAGE.names, images[0], strict=True))
    areas = [dict(run_id=k, x=0, y=0, width=20, height=20) for k in range(30)]
    batch = pa.RecordBatch.from_pylist([{"image": image, "boxes": areas}])
    assert [b.num_rows for b in udfs.gray_crops(iter([batch]))] == [3] * 10
