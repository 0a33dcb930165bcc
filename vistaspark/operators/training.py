"""Learning a face cascade from labelled boxes by boosting over histograms.

Each labelled box becomes a window of fixed size, and each window a row of small numbers: the
steps that the responses of all candidate features fall into. A boosting round sums, over all
rows, the weights of faces and others in every step of every feature, and takes the feature and
step that split them best. Weights follow from the model so far, so rounds leave no state behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vistaspark.functions import detector, pixels
from vistaspark.functions.cascade import load_usable
from vistaspark.functions.columns import BOX_FIELDS, valid_image
from vistaspark.functions.haar import STEPS, Stump, feature_pool, model_xml, response_steps, votes
from vistaspark.functions.udfs import gray_levels
from vistaspark.operators.labels import clean_annotations
from vistaspark.operators.side_rows import with_side_rows
from vistaspark.sources.tables import write_and_read

WINDOW = 20
STAGES = (8, 12, 16)  # stumps in each stage
LEAST_RECALL = 0.995  # of the faces that reach a stage, for all stages but the last
BLOCK = 256  # features summed together
CODED = 64  # windows whose responses are held together
Stage = tuple[list[Stump], float]
WINDOWS = pa.list_(pa.struct([("face", pa.bool_()), ("levels", pa.binary())]))


def labelled_windows(images: DataFrame, annotations: DataFrame, width: int = WINDOW, height: int = WINDOW) -> DataFrame:
    """One row (origin, face, levels) for each distinct box labelled as a face or not one.

    Only boxes wholly inside a valid image count. Each is cut from the equalized image and resized. The
    boxes go to the images, which must come straight from files and aren't moved.
    """
    boxes = clean_annotations(annotations).where("label IN ('face', 'not_face')")
    boxes = boxes.select("origin", *BOX_FIELDS, (F.col("label") == "face").alias("face")).distinct()

    @arrow_udf("array<struct<face:boolean,levels:binary>>")
    def cut(images: pa.Array, areas: pa.Array) -> pa.Array:
        out = []
        for img, found in zip(images.to_pylist(), areas.to_pylist(), strict=True):
            inside = [b for b in found if b["x"] >= 0 and b["y"] >= 0 and b["x"] + b["width"] <= img["width"] and b["y"] + b["height"] <= img["height"]]
            levels = np.frombuffer(pixels.equalize(gray_levels(img)), np.uint8).reshape(img["height"], img["width"]) if inside else None
            crops = ((b["face"], levels[b["y"] : b["y"] + b["height"], b["x"] : b["x"] + b["width"]]) for b in inside)
            out.append([{"face": face, "levels": pixels.downscale_array(crop, height, width).tobytes()} for face, crop in crops])
        return pa.array(out, WINDOWS)

    labelled = with_side_rows(images.where(valid_image()), boxes, "boxes").where(F.size("boxes") > 0)
    windows = labelled.select("image.origin", F.explode_outer(cut("image", "boxes")).alias("w"))
    return windows.select("origin", "w.*").where("face IS NOT NULL")


def _stack(column: pa.Array, width: int, height: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), height, width)


def with_mirrored(windows: np.ndarray, face: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds the mirror images of all windows, and those upside down of windows that are no faces."""
    both = np.concatenate([windows, windows[:, :, ::-1]])
    others = both[~np.tile(face, 2)]
    return np.concatenate([both, others[:, ::-1]]), np.concatenate([face, face, np.zeros(len(others), bool)])


def _coded(width: int, height: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                windows, face = with_mirrored(_stack(part["levels"], width, height), part["face"].to_numpy(zero_copy_only=False).astype(bool))
                for first in range(0, len(windows), CODED):
                    steps, clear = response_steps(windows[first : first + CODED])
                    rows = [pa.array([s.tobytes() for s in steps[clear]], pa.binary()), pa.array(face[first : first + CODED][clear])]
                    yield pa.RecordBatch.from_arrays(rows, names=["steps", "face"])

    return code


def _survivors(batch: pa.RecordBatch, stages: list[Stage]) -> tuple[np.ndarray, np.ndarray]:
    """Steps and labels of the coded windows that pass all stages."""
    steps = np.frombuffer(b"".join(batch["steps"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    face = batch["face"].to_numpy(zero_copy_only=False).astype(bool)
    for stumps, least in stages:
        passed = votes(steps, stumps) >= least
        steps, face = steps[passed], face[passed]
    return steps, face


def next_stump(coded: DataFrame, stages: list[Stage], stumps: list[Stump], kinds: tuple[float, float], n_features: int) -> Stump:
    """The stump that, added to these, leaves the least squared error over the windows that pass all stages.

    ``kinds`` are the weights of a window that is no face and of a face. Each task sends its sums in
    blocks of features, and the tasks that add them up return the best stump of each block.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_features * STEPS))
        cells = np.arange(n_features) * STEPS
        for batch in batches:
            steps, face = _survivors(batch, stages)
            weight = np.where(face, kinds[1], kinds[0]) * np.exp(np.where(face, -1, 1) * votes(steps, stumps))
            for kind in (0, 1):
                own, some = weight[face == kind], steps[face == kind]
                for at in range(0, len(own), 256):
                    where = (some[at : at + 256] + cells).ravel()
                    sums[kind] += np.bincount(where, np.repeat(own[at : at + 256], n_features), n_features * STEPS)
        sums = sums.reshape(2, n_features, STEPS)
        blocks = range(0, n_features, BLOCK)
        rows = [pa.array(blocks, pa.int32()), pa.array([sums[:, b : b + BLOCK].tobytes() for b in blocks], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, names=["block", "sums"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(0)
        for batch in batches:
            for key, raw in zip(batch["block"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                sums = np.frombuffer(raw).reshape(2, -1, STEPS)
                if key == block:
                    total = total + sums
                    continue
                if block is not None:
                    yield _best_stump(block, total)
                block, total = key, sums
        if block is not None:
            yield _best_stump(block, total)

    sums = coded.mapInArrow(add_up, "block int, sums binary").repartition("block").sortWithinPartitions("block")
    found = sums.mapInArrow(best, "error double, feature int, step int, left double, right double")
    return Stump(*found.agg(F.min(F.struct("error", "feature", "step", "left", "right"))).first()[0][1:])


def reached_sums(coded: DataFrame, stages: list[Stage], stumps: list[Stump]) -> list[tuple[float, int, int]]:
    """The distinct sums of these stumps in ascending order, with the faces and others that reach them.

    Only windows that pass all stages count. Stumps have two values each, so there are few sums
    however many windows there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, face = _survivors(batch, stages)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(votes(steps, stumps), 6)), pa.array(face)], names=["total", "face"])

    rows = coded.mapInArrow(add_up, "total double, face boolean").groupBy("total")
    return sorted(tuple(r) for r in rows.agg(F.count_if("face"), F.count_if(~F.col("face"))).collect())


def _best_stump(block: int, sums: np.ndarray) -> pa.RecordBatch:
    """The best stump of a block of features, from the weights of others and faces in each step."""
    below = np.cumsum(sums, axis=2)[..., :-1]
    above = sums.sum(2, keepdims=True) - below
    sides = [(s[1] - s[0]) / np.maximum(s.sum(0), 1e-12) for s in (below, above)]
    # A side with weight w and mean label v leaves an error of w - w * v * v.
    error = sums.sum((0, 2))[:, None] - sum(s.sum(0) * v**2 for s, v in zip((below, above), sides, strict=True))
    feature, step = np.unravel_index(np.argmin(error), error.shape)
    row = {"error": error[feature, step], "feature": block + feature, "step": step + 1, "left": sides[0][feature, step], "right": sides[1][feature, step]}
    kinds = (pa.float64(), pa.int32(), pa.int32(), pa.float64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))


def _threshold(sums: list[tuple[float, int, int]], last: bool) -> float:
    """The least sum that passes, halfway between two that occur.

    The last stage weighs errors on both kinds equally. Earlier ones lose few faces at most.
    """
    faces, others = sum(s[1] for s in sums), sum(s[2] for s in sums)
    best, choice, lost, rejected, previous = -1.0, sums[0][0] - 1, 0, 0, sums[0][0] - 2
    for total, n_faces, n_others in sums:
        worth = rejected / max(others, 1) - lost / max(faces, 1)
        if worth >= best and (last or lost <= (1 - LEAST_RECALL) * faces):
            best, choice = worth, (total + previous) / 2
        lost, rejected, previous = lost + n_faces, rejected + n_others, total
    return choice


def train(windows: DataFrame, width: int = WINDOW, height: int = WINDOW, stages: tuple[int, ...] = STAGES) -> str | None:
    """A model file learnt from ``windows`` (face, levels), or None if they lack faces or others.

    Each stage learns from the windows that pass those before it. Training ends early once no other
    window passes; windows without contrast need no learning, as detection always rejects them.
    """
    if windows.select("face").distinct().count() < 2:
        return None
    coded = write_and_read(windows.select("levels", "face").mapInArrow(_coded(width, height), "steps binary, face boolean"), "coded-windows")
    n_features = len(feature_pool(width, height))
    found: list[Stage] = []
    for k, n_stumps in enumerate(stages):
        _, faces, others = next(iter(reached_sums(coded, found, [])), (0, 0, 0))
        if not faces or not others:
            break
        stumps: list[Stump] = []
        for _ in range(n_stumps):
            stumps.append(next_stump(coded, found, stumps, (0.5 / others, 0.5 / faces), n_features))
        found.append((stumps, _threshold(reached_sums(coded, found, stumps), k == len(stages) - 1)))
    return model_xml(width, height, found or [([Stump(0, 1, 1.0, 1.0)], 0.0)])


def accepted(windows: DataFrame, xml: str, output_col: str = "accepted") -> DataFrame:
    """Adds whether the detector takes each window for a face."""
    model = load_usable(xml)

    @arrow_udf("boolean")
    def judge(levels: pa.Array) -> pa.Array:
        stack = _stack(levels, model.width, model.height)
        return pa.array([len(detector.scan(window, model)[0]) > 0 for window in stack], pa.bool_())

    return windows.withColumn(output_col, judge("levels"))
