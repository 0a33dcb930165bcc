"""Scanning one gray image that is too large for any single task.

The image is a table of strips. At each scale, strips shrink the rows they hold and send them to
tiles: bands of the shrunken image that overlap by one window less a row. Every window then lies
in exactly one tile, so however the image is cut, the hits are those of an undivided scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.functions import detector
from vistaspark.functions.cascade import Cascade
from vistaspark.functions.pixels import equalizing_levels, resize_axis

TILE_PIXELS = 1 << 21
STRIP_PIXELS = 1 << 19  # of neighbouring strips that are shrunk together
HITS = pa.schema([("k", pa.int32()), ("x", pa.int32()), ("y", pa.int64()), ("width", pa.int32()), ("height", pa.int32())])


def _strips(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and pixels of each strip, as wide as the image."""
    for batch in batches:
        for row in range(batch.num_rows):
            y, height, own = (batch[c][row].as_py() for c in ("y", "height", "width"))
            levels = np.frombuffer(batch["levels"][row].as_buffer(), np.uint8).reshape(height, own)
            yield y, np.pad(levels, ((0, 0), (0, width - own)))


def _joined(strips: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """The same rows in fewer strips: those that follow each other are put together up to ``STRIP_PIXELS``."""
    first, end, parts = 0, 0, []
    for y, levels in strips:
        if parts and (y != end or (end - first + len(levels)) * levels.shape[1] > STRIP_PIXELS):
            yield first, np.concatenate(parts)
            parts = []
        if not parts:
            first = y
        parts.append(levels)
        end = y + len(levels)
    if parts:
        yield first, np.concatenate(parts)


def level_counts(strips: DataFrame, width: int) -> np.ndarray:
    """The number of pixels at each gray level of the whole image."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for _, levels in _strips(batches, width):
            total += np.bincount(levels.ravel(), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["level", "n"])

    found = np.zeros(256, np.int64)
    for level, n in strips.mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        found[level] = n
    return found


def _source_rows(rows: np.ndarray, source: int, shrunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of the shrunken image, the two rows they come from and the weight of the second, of 256."""
    f = np.clip((rows + 0.5) * (source / shrunk) - 0.5, 0.0, source - 1)
    i = np.floor(f).astype(np.int64)
    return i, np.minimum(i + 1, source - 1), np.rint((f - i) * 256).astype(np.int64)


def _tile_rows(width: int, window: int) -> int:
    """The even number of window positions down a tile."""
    return 2 * max(window, TILE_PIXELS // width // 2)


def raw_hits_in_strips(strips: DataFrame, model: Cascade, scale_factor: float = 1.1) -> DataFrame:
    """Every window of the equalized image that the model accepts: scale step k, x, y, width and height.

    ``strips`` has y (the first row), height, width and levels (gray, row by row) of each strip. Together
    they cover every row once. The image is as wide as the widest; pixels that others lack are black. Rows
    of the image must fit into a task's memory many times over, the image needn't. At scale s =
    ``scale_factor`` ** k, windows stand on every second row and column while s < 2, then on every one. Hits
    aren't merged. No strips give no hits.
    """
    detector.check_scale_factor(scale_factor)
    height, width = strips.agg(F.max(F.col("y") + F.col("height")), F.max("width")).first()
    spark, schema = strips.sparkSession, "k int, x int, y long, width int, height int"
    scales = []
    while height and max(np.rint(model.width * scale_factor ** len(scales)) / width, np.rint(model.height * scale_factor ** len(scales)) / height) <= 1:
        s = scale_factor ** len(scales)
        scales.append((s, int(np.rint(height / s)), int(np.rint(width / s))))
    if not scales:
        return spark.createDataFrame([], schema)
    table = equalizing_levels(level_counts(strips, width))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Weighted sums of levels stay below 2**24.
        columns = [(i, j, a.astype(np.int32)) for i, j, a in (resize_axis(width, w) for _, _, w in scales)]
        for y, levels in _joined(_strips(batches, width)):
            levels, end = table[levels].astype(np.int32), y + len(levels)
            for k, (_, shrunk_height, shrunk_width) in enumerate(scales):
                ratio = shrunk_height / height
                near = np.arange(max(0, int((y - 1) * ratio) - 2), min(shrunk_height, int((end + 1) * ratio) + 3))
                i, j, below = _source_rows(near, height, shrunk_height)
                parts = [(((first >= y) & (first < end)) * weight).astype(np.int32) for first, weight in ((i, 256 - below), (j, below))]
                mine = np.flatnonzero(parts[0] + parts[1])
                if not len(mine):
                    continue
                near, i, j = near[mine], np.clip(i[mine] - y, 0, len(levels) - 1), np.clip(j[mine] - y, 0, len(levels) - 1)
                left, right, beside = columns[k]
                rows = parts[0][mine][:, None] * levels[i] + parts[1][mine][:, None] * levels[j]
                rows = (256 - beside) * rows.take(left, axis=1) + beside * rows.take(right, axis=1)
                whole = parts[0][mine] + parts[1][mine] == 256
                turns = np.flatnonzero(whole[1:] != whole[:-1]) + 1
                step = _tile_rows(shrunk_width, model.height)
                # A row is part of the tile that starts at or above it, and of the one before if that reaches so far.
                for tile in range(max(0, (int(near[0]) - model.height + 1) // step), int(near[-1]) // step + 1):
                    a, b = np.searchsorted(near, [tile * step, tile * step + step + model.height - 1])
                    edges = [a, *turns[(turns > a) & (turns < b)], b] if b > a else []
                    for lo, hi in pairwise(edges):
                        # Rows whose two source rows are both here are done and go as levels, the others as sums.
                        own = ((rows[lo:hi] + 32768) >> 16).astype(np.uint8) if whole[lo] else rows[lo:hi]
                        values = [k, tile, int(near[lo]) - tile * step, bool(whole[lo]), own.tobytes()]
                        arrays = [pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()), strict=True)]
                        yield pa.RecordBatch.from_arrays(arrays, names=["k", "tile", "at", "whole", "rows"])

    def scan(key: tuple, parts: pa.Table) -> pa.Table:
        k, tile = (v.as_py() for v in key)
        s, shrunk_height, shrunk_width = scales[k]
        step = _tile_rows(shrunk_width, model.height)
        sums = np.zeros((min(step + model.height - 1, shrunk_height - tile * step), shrunk_width), np.int32)
        for at, whole, raw in zip(*(parts[c].to_pylist() for c in ("at", "whole", "rows")), strict=True):
            rows = np.frombuffer(raw, np.uint8 if whole else np.int32).reshape(-1, shrunk_width).astype(np.int32) << (16 if whole else 0)
            sums[at : at + len(rows)] += rows
        xs, ys = detector.scan(((sums + 32768) >> 16).astype(np.uint8), model, 2 if s < 2 else 1)
        sides = [np.full(len(xs), np.rint(side * s)) for side in (model.width, model.height)]
        found = [np.full(len(xs), k), np.rint(xs * s), np.rint((ys + tile * step) * s), *sides]
        return pa.Table.from_arrays([pa.array(c.astype(np.int64)).cast(f.type) for c, f in zip(found, HITS, strict=True)], schema=HITS)

    tiles = strips.mapInArrow(shrink, "k int, tile long, at int, whole boolean, rows binary")
    return tiles.groupBy("k", "tile").applyInArrow(scan, schema)
