"""A huge image is scanned in strips with the hits of an undivided scan."""

from __future__ import annotations

import numpy as np
import pytest
from vistaspark.functions.pixels import downscale_array, equalize
from vistaspark.operators import huge_images
from vistaspark.operators.ordered import running_total

SCHEMA = "y long, height int, width int, levels binary"


def test_neighbouring_strips_are_joined():
    canvas = np.arange(3000, dtype=np.uint32).astype(np.uint8).reshape(300, 10)
    strips = [(y, canvas[y : y + 3]) for y in range(0, 300, 3) if y != 150]
    found = list(huge_images._joined(iter(strips)))
    assert [(y, len(levels)) for y, levels in found] == [(0, 150), (153, 147)]
    assert all((levels == canvas[y : y + len(levels)]).all() for y, levels in found)
    large = [(0, np.zeros((1000, 500), np.uint8)), (1000, np.zeros((1000, 500), np.uint8))]
    assert len(list(huge_images._joined(iter(large)))) == 2


def test_running_total(spark):
    rows = spark.range(1000).selectExpr("(id * 7) % 1000 AS id", "CAST(id % 5 AS INT) AS n")
    found = {r["id"]: r["before"] for r in running_total(rows, "id", "n", "before").collect()}
    n = {r["id"]: r["n"] for r in rows.collect()}
    assert found == {i: sum(n[j] for j in range(i)) for i in range(1000)}
