"""How often boxes are compared when pairs of overlapping ones are sought."""

from __future__ import annotations

from pyspark.sql import functions as F

from vistaspark.operators.clusters import _cells_within, overlapping_box_pairs


def test_boxes_reach_few_cells(spark):
    x = F.col("id") * 7
    assert spark.range(1000).select(F.explode(_cells_within(x, x, F.lit(10)))).count() < 1600


def test_overlapping_boxes_meet_once(spark):
    rows = [("a", 1, 0, 0, 100, 100), ("a", 2, 5, -5, 100, 100), ("a", 3, 0, 0, 81, 100), ("a", 4, 60, 0, 100, 100), ("b", 5, 0, 0, 100, 100)]
    boxes = spark.createDataFrame(rows, "origin string, id long, x int, y int, width int, height int")
    pairs = overlapping_box_pairs(boxes, "origin", "id", 0.8)
    assert sorted((r["id_a"], r["id_b"]) for r in pairs.collect()) == [(1, 2), (1, 3)]
