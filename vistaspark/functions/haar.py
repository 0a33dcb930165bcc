"""Haar features of labelled windows: their responses in steps, and the model file made from chosen ones."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

STEPS = 64
Rect = tuple[int, int, int, int, float]


@dataclass(frozen=True)
class Stump:
    """Adds ``left`` if a feature's response is in a step below ``step``, else ``right``."""

    feature: int
    step: int
    left: float
    right: float


@lru_cache(4)
def feature_pool(width: int, height: int, grid: int = 2) -> tuple[tuple[Rect, Rect], ...]:
    """All features of two or three equal bands, side by side or stacked, with corners on a grid.

    Each is the whole area with weight -1 and its last or middle band with the number of bands.
    """
    pool = []
    for bands in (2, 3):
        for x in range(0, width, grid):
            for y in range(0, height, grid):
                for w in range(grid, width - x + 1, grid):
                    for h in range(grid, height - y + 1, grid):
                        if x + w * bands <= width:
                            pool.append(((x, y, w * bands, h, -1.0), (x + w, y, w, h, float(bands))))
                        if y + h * bands <= height:
                            pool.append(((x, y, w, h * bands, -1.0), (x, y + h, w, h, float(bands))))
    return tuple(pool)


@lru_cache(4)
def _sums(width: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights that turn a window's flat integral image into all responses, and each response's range."""
    pool = feature_pool(width, height)
    area = (width - 2) * (height - 2)
    weights = np.zeros(((width + 1) * (height + 1), len(pool)))
    for k, rects in enumerate(pool):
        for x, y, w, h, weight in rects:
            for cx, cy, sign in ((x, y, 1), (x + w, y, -1), (x, y + h, -1), (x + w, y + h, 1)):
                weights[cy * (width + 1) + cx, k] += sign * weight
    return weights, np.array([2.0 * w * h / area for (_, _, w, h, _), _ in pool])


def response_steps(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step of every response of gray windows (n, height, width), and which windows have enough contrast.

    Responses are divided by the deviation of the window without its border, as in detection, and
    the range of each feature by ``STEPS``. Windows without contrast are never faces to the detector.
    """
    n, height, width = windows.shape
    levels = windows.astype(np.float64)
    flat = np.zeros((n, height + 1, width + 1))
    flat[:, 1:, 1:] = levels.cumsum(1).cumsum(2)
    inner = levels[:, 1:-1, 1:-1].reshape(n, -1)
    area = inner.shape[1]
    norm = np.sqrt(np.maximum(area * (inner**2).sum(1) - inner.sum(1) ** 2, 0))
    clear = norm > 10.0 * area
    weights, reach = _sums(width, height)
    values = flat.reshape(n, -1) @ weights / np.where(clear, norm, 1)[:, None]
    return np.clip((values + reach) * (STEPS / 2 / reach), 0, STEPS - 1).astype(np.uint8), clear


def votes(steps: np.ndarray, stumps: list[Stump]) -> np.ndarray:
    """The sum of the stumps for each row of steps."""
    total = np.zeros(len(steps))
    for s in stumps:
        total += np.where(steps[:, s.feature] < s.step, s.left, s.right)
    return total


def model_xml(width: int, height: int, stages: list[tuple[list[Stump], float]]) -> str:
    """A model file of stages, each some stumps and the least sum that passes."""
    pool, (_, reach) = feature_pool(width, height), _sums(width, height)
    used = sorted({s.feature for stumps, _ in stages for s in stumps})
    root = ET.Element("opencv_storage")
    cascade = ET.SubElement(root, "cascade", type_id="opencv-cascade-classifier")
    for name, value in (("stageType", "BOOST"), ("featureType", "HAAR"), ("height", height), ("width", width), ("stageNum", len(stages))):
        ET.SubElement(cascade, name).text = str(value)
    parts = ET.SubElement(cascade, "stages")
    for stumps, least in stages:
        stage = ET.SubElement(parts, "_")
        ET.SubElement(stage, "maxWeakCount").text = str(len(stumps))
        ET.SubElement(stage, "stageThreshold").text = repr(float(least))
        weak = ET.SubElement(stage, "weakClassifiers")
        for s in stumps:
            border = float(s.step * 2 * reach[s.feature] / STEPS - reach[s.feature])
            one = ET.SubElement(weak, "_")
            ET.SubElement(one, "internalNodes").text = f"0 -1 {used.index(s.feature)} {border!r}"
            ET.SubElement(one, "leafValues").text = f"{s.left!r} {s.right!r}"
    features = ET.SubElement(cascade, "features")
    for k in used:
        one = ET.SubElement(features, "_")
        rects = ET.SubElement(one, "rects")
        for x, y, w, h, weight in pool[k]:
            ET.SubElement(rects, "_").text = f"{x} {y} {w} {h} {weight}"
        ET.SubElement(one, "tilted").text = "0"
    ET.indent(root)
    return ET.tostring(root, encoding="unicode", xml_declaration=True)
