"""Arrow UDFs that run the NumPy kernels on executors, one Arrow batch at a time.

Each UDF receives whole Arrow arrays (an image struct, a list of boxes, file
bytes) and returns an Arrow array, so rows cross the JVM/Python boundary in
columnar batches. Invalid images (see ``columns.valid_image``) give null
results; the checks are repeated here because Spark evaluates a Python UDF on
every input row of its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from vistaspark.functions import boxes as boxlib
from vistaspark.functions import cascade as cascadelib
from vistaspark.functions import codecs, detector, pixels
from vistaspark.functions.columns import BOX, BOXES

PA_BOX = pa.struct([(n, pa.int32()) for n in ("x", "y", "width", "height")])
PA_HIT_BOX = pa.struct([(n, pa.int32()) for n in ("x", "y", "width", "height", "hits")])
HIT_BOX = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("x", "y", "width", "height", "hits")]
)

_MODE_CHANNELS = {0: 1, 16: 3, 24: 4}


def is_valid(img: dict | None) -> bool:
    if img is None:
        return False
    h, w, n, mode, data = img["height"], img["width"], img["nChannels"], img["mode"], img["data"]
    if mode not in _MODE_CHANNELS or _MODE_CHANNELS[mode] != n:
        return False
    if h is None or w is None or h <= 0 or w <= 0 or data is None:
        return False
    return len(data) == h * w * n


def gray_levels(img: dict) -> bytes:
    return pixels.grayscale(img["height"], img["width"], img["nChannels"], img["data"])


def _map_valid(images: pa.Array, fn, out_type: pa.DataType) -> pa.Array:
    out = [fn(img) if is_valid(img) else None for img in images.to_pylist()]
    return pa.array(out, type=out_type)


@arrow_udf(T.BinaryType())
def gray_image(images: pa.Array) -> pa.Array:
    """8-bit luma bytes of each valid image."""
    return _map_valid(images, gray_levels, pa.binary())


@arrow_udf(T.BinaryType())
def equalized_image(images: pa.Array) -> pa.Array:
    """Histogram-equalized luma bytes of each valid image."""
    return _map_valid(images, lambda img: pixels.equalize(gray_levels(img)), pa.binary())


@arrow_udf(T.ArrayType(T.LongType()))
def gray_histogram(images: pa.Array) -> pa.Array:
    """256 pixel counts per gray level of each valid image."""
    return _map_valid(images, lambda img: pixels.histogram(gray_levels(img)).tolist(), pa.list_(pa.int64()))


GRAY_MOMENTS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n", "total", "total_sq", "min_gray", "max_gray")]
)


@arrow_udf(GRAY_MOMENTS)
def gray_moments(images: pa.Array) -> pa.Array:
    """Count, sum, sum of squares, minimum and maximum of the gray levels."""

    def fn(img):
        n, s, q, lo, hi = pixels.gray_moments(gray_levels(img))
        return {"n": n, "total": s, "total_sq": q, "min_gray": lo, "max_gray": hi}

    return _map_valid(images, fn, pa.struct([(f.name, pa.int64()) for f in GRAY_MOMENTS.fields]))


SAMPLE_TOTALS = T.StructType([T.StructField(n, T.LongType()) for n in ("sample_sum", "gray_sum")])


@arrow_udf(SAMPLE_TOTALS)
def sample_totals(images: pa.Array) -> pa.Array:
    """Sum of all raw bytes and sum of all gray levels of each valid image."""

    def fn(img):
        raw = np.frombuffer(img["data"], dtype=np.uint8)
        gray = np.frombuffer(gray_levels(img), dtype=np.uint8)
        return {"sample_sum": int(raw.sum(dtype=np.int64)), "gray_sum": int(gray.sum(dtype=np.int64))}

    return _map_valid(images, fn, pa.struct([("sample_sum", pa.int64()), ("gray_sum", pa.int64())]))


@arrow_udf(T.ArrayType(T.IntegerType()))
def sample_values(images: pa.Array) -> pa.Array:
    """Every byte of each valid image as an int, in storage order."""
    rows = images.to_pylist()
    lengths = np.zeros(len(rows), dtype=np.int64)
    chunks = []
    valid = np.zeros(len(rows), dtype=bool)
    for k, img in enumerate(rows):
        if is_valid(img):
            valid[k] = True
            lengths[k] = len(img["data"])
            chunks.append(np.frombuffer(img["data"], dtype=np.uint8))
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    offsets[1:] = np.cumsum(lengths)
    values = np.concatenate(chunks).astype(np.int32) if chunks else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(
        pa.array(offsets), pa.array(values), mask=pa.array(~valid)
    )


DOWNSCALED = T.StructType(
    [
        T.StructField("dh", T.IntegerType()),
        T.StructField("dw", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


@arrow_udf(DOWNSCALED)
def downscaled_gray(images: pa.Array, factors: pa.Array) -> pa.Array:
    """Gray image shrunk by the given factor with the fixed-point bilinear rule."""
    out = []
    for img, factor in zip(images.to_pylist(), factors.to_pylist()):
        res = None
        if is_valid(img) and factor:
            small = pixels.downscale(img["height"], img["width"], gray_levels(img), float(factor))
            if small is not None:
                res = {"dh": small[0], "dw": small[1], "data": small[2]}
        out.append(res)
    return pa.array(out, type=pa.struct([("dh", pa.int32()), ("dw", pa.int32()), ("data", pa.binary())]))


DRAWN = T.StructType([T.StructField("nChannels", T.IntegerType()), T.StructField("data", T.BinaryType())])


def _draw_batch(images: pa.Array, faces: pa.Array, color) -> pa.Array:
    out = []
    for img, boxes in zip(images.to_pylist(), faces.to_pylist()):
        if not is_valid(img):
            out.append(None)
            continue
        ch, data = pixels.draw_outlines(img["height"], img["width"], img["nChannels"], img["data"], boxes, color)
        out.append({"nChannels": ch, "data": data})
    return pa.array(out, type=pa.struct([("nChannels", pa.int32()), ("data", pa.binary())]))


@arrow_udf(DRAWN)
def draw_green(images: pa.Array, faces: pa.Array) -> pa.Array:
    """Original image with one-pixel green (B, G, R = 0, 255, 0) box outlines."""
    return _draw_batch(images, faces, (0, 255, 0))


def draw_udf(color=(0, 255, 0)):
    """A drawing UDF for another B, G, R colour."""

    @arrow_udf(DRAWN)
    def draw(images: pa.Array, faces: pa.Array) -> pa.Array:
        return _draw_batch(images, faces, tuple(color))

    return draw


DECODED = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Characters left as they are when a path becomes a URI: letters, digits,
# "-._~" (always kept by quote) plus these path and sub-delimiter characters.
URI_SAFE = "/:@!$&'()*,;="


def path_to_uri(path: str) -> str:
    """Percent-encode a path so that percent-decoding gives the path back."""
    scheme, sep, rest = path.partition("://")
    if not sep:
        return "file:" + quote(path, safe=URI_SAFE)
    return scheme + "://" + quote(rest, safe=URI_SAFE)


def decode_batch(paths: pa.Array, contents: pa.Array) -> pa.Array:
    """Decode a batch of files (PNG or 24-bit BMP, by signature) to image structs."""
    out = []
    for path, content in zip(paths.to_pylist(), contents.to_pylist()):
        h, w, n, mode, data = codecs.decode_image(content)
        out.append(
            {
                "origin": path_to_uri(path) if path is not None else None,
                "height": h,
                "width": w,
                "nChannels": n,
                "mode": mode,
                "data": data,
            }
        )
    fields = [("origin", pa.string())] + [(k, pa.int32()) for k in ("height", "width", "nChannels", "mode")]
    return pa.array(out, type=pa.struct(fields + [("data", pa.binary())]))


@arrow_udf(DECODED)
def decode_file(paths: pa.Array, contents: pa.Array) -> pa.Array:
    """Decode file bytes (PNG or 24-bit BMP, by signature) to an image row."""
    return decode_batch(paths, contents)


@arrow_udf(T.StringType())
def file_format(contents: pa.Array) -> pa.Array:
    """'png' or 'bmp' from the file's signature bytes, else null."""
    return pa.array([codecs.sniff_format(c) for c in contents.to_pylist()], type=pa.string())


@arrow_udf(T.BinaryType())
def png_bytes(images: pa.Array) -> pa.Array:
    """Lossless PNG encoding of each valid image (gray, BGR or BGRA)."""
    return _map_valid(
        images,
        lambda img: codecs.encode_png(img["height"], img["width"], img["nChannels"], img["data"]),
        pa.binary(),
    )


def box_rows(faces: pa.Array) -> list[list[tuple[int, int, int, int]]]:
    """Per row of a list<box> array, its usable boxes as (x, y, width, height) tuples.

    Reads the struct's child arrays as NumPy columns instead of converting
    each box to a Python dict. A box is usable when no field is null and
    width and height are positive; a null list gives no boxes.
    """
    faces = faces.combine_chunks() if isinstance(faces, pa.ChunkedArray) else faces
    n = len(faces)
    offsets = faces.offsets.to_numpy()
    children = faces.values.flatten()
    bad = None
    for child in children:
        nulls = child.is_null().to_numpy(zero_copy_only=False)
        bad = nulls if bad is None else bad | nulls
    cols = [child.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for child in children]
    usable = ~bad & (cols[2] > 0) & (cols[3] > 0) if len(cols[0]) else np.zeros(0, dtype=bool)
    keep = np.nonzero(usable)[0]
    starts = np.searchsorted(keep, offsets[:-1])
    stops = np.searchsorted(keep, offsets[1:])
    null_rows = faces.is_null().to_numpy(zero_copy_only=False)
    stops = np.where(null_rows, starts, stops)
    table = np.stack(cols, axis=1)[keep].tolist() if len(keep) else []
    return [[tuple(r) for r in table[a:b]] for a, b in zip(starts.tolist(), stops.tolist())] if n else []


def _hit_box_lists(rows: list[list[tuple]]) -> pa.Array:
    """list<struct<x, y, width, height, hits>> from per-row lists of 5-tuples, built column-wise."""
    sizes = np.fromiter((len(r) for r in rows), dtype=np.int32, count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    flat = np.array([b for r in rows for b in r], dtype=np.int32).reshape(-1, 5)
    fields = [pa.array(flat[:, k], type=pa.int32()) for k in range(5)]
    values = pa.StructArray.from_arrays(fields, names=["x", "y", "width", "height", "hits"])
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values)


@arrow_udf(T.ArrayType(HIT_BOX))
def grouped_boxes(faces: pa.Array, min_neighbors: pa.Array, eps: pa.Array) -> pa.Array:
    """Merged boxes with their hit counts for each array of raw boxes (never null)."""
    out = [
        boxlib.group_rectangles(boxes, int(m or 0), float(e))
        for boxes, m, e in zip(box_rows(faces), min_neighbors.to_pylist(), eps.to_pylist())
    ]
    return _hit_box_lists(out)


MATCH = T.StructType([T.StructField(n, T.IntegerType()) for n in ("tp", "fp", "fn")])


@arrow_udf(MATCH)
def match_counts(preds: pa.Array, truths: pa.Array) -> pa.Array:
    """Greedy IoU >= 0.5 matching of predicted to true boxes (usable ones): tp, fp, fn."""
    out = []
    for pb, tb in zip(box_rows(preds), box_rows(truths)):
        tp, fp, fn = boxlib.greedy_match(pb, tb)
        out.append({"tp": tp, "fp": fp, "fn": fn})
    return pa.array(out, type=pa.struct([("tp", pa.int32()), ("fp", pa.int32()), ("fn", pa.int32())]))


CROPS = "run_id long, origin string, x int, y int, width int, height int, data binary"
PA_CROPS = pa.schema(
    [("run_id", pa.int64()), ("origin", pa.string())]
    + [(n, pa.int32()) for n in ("x", "y", "width", "height")]
    + [("data", pa.binary())]
)
CROP_BYTES = 1 << 20  # gray pixels handed on together


def gray_crops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The gray pixels of each image's boxes, clipped to the image: the clipped boxes and their bytes, row-major.

    For ``mapInArrow`` over the columns image and boxes. Gives nothing for invalid images, boxes with a null
    field and boxes that lie outside. An image is turned gray once, and its crops aren't held together.
    """
    rows, held = [], 0
    for batch in batches:
        for image, boxes in zip(batch.column("image"), batch.column("boxes"), strict=True):
            img = image.as_py()
            if not is_valid(img):
                continue
            gray = np.frombuffer(gray_levels(img), dtype=np.uint8).reshape(img["height"], img["width"])
            for b in boxes.as_py():
                if any(b[k] is None for k in ("x", "y", "width", "height")):
                    continue
                x1, y1 = max(b["x"], 0), max(b["y"], 0)
                x2, y2 = min(b["x"] + b["width"], img["width"]), min(b["y"] + b["height"], img["height"])
                if x2 <= x1 or y2 <= y1:
                    continue
                area = {"x": x1, "y": y1, "width": x2 - x1, "height": y2 - y1, "data": gray[y1:y2, x1:x2].tobytes()}
                rows.append({"run_id": b["run_id"], "origin": img["origin"], **area})
                held += len(area["data"])
                if held >= CROP_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, PA_CROPS)
                    rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PA_CROPS)


MATCH_AT = T.StructType([T.StructField(n, T.IntegerType()) for n in ("m", "tp", "fp", "fn")])
PA_MATCH_AT = pa.struct([(n, pa.int32()) for n in ("m", "tp", "fp", "fn")])


@arrow_udf(T.ArrayType(MATCH_AT))
def match_counts_each(faces: pa.Array, truths: pa.Array, thresholds: pa.Array, eps: pa.Array) -> pa.Array:
    """tp, fp, fn of raw boxes grouped under each min_neighbors in ``thresholds``, clustering once per row."""
    out = []
    for raw, tb, ms, e in zip(box_rows(faces), box_rows(truths), thresholds.to_pylist(), eps.to_pylist()):
        merged = boxlib.group_rectangles_each(raw, ms, float(e))
        row = []
        for m, boxes in zip(ms, merged):
            tp, fp, fn = boxlib.greedy_match([b[:4] for b in boxes], tb)
            row.append({"m": m, "tp": tp, "fp": fp, "fn": fn})
        out.append(row)
    return pa.array(out, type=pa.list_(PA_MATCH_AT))


TRUTH_MATCH = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("x", "y", "width", "height")]
    + [T.StructField("matched", T.BooleanType())]
)
PA_TRUTH_MATCH = pa.struct([(n, pa.int32()) for n in ("x", "y", "width", "height")] + [("matched", pa.bool_())])


def _flagged_boxes(preds: pa.Array, truths: pa.Array, assign) -> pa.Array:
    out = [
        [dict(zip(("x", "y", "width", "height", "matched"), (*box, flag))) for box, flag in assign(pb, tb)]
        for pb, tb in zip(box_rows(preds), box_rows(truths))
    ]
    return pa.array(out, type=pa.list_(PA_TRUTH_MATCH))


@arrow_udf(T.ArrayType(TRUTH_MATCH))
def truth_matches(preds: pa.Array, truths: pa.Array) -> pa.Array:
    """Each true box with whether the greedy IoU >= 0.5 matching found it."""
    return _flagged_boxes(preds, truths, boxlib.greedy_assignment)


@arrow_udf(T.ArrayType(TRUTH_MATCH))
def prediction_matches(preds: pa.Array, truths: pa.Array) -> pa.Array:
    """Each predicted box with whether the greedy IoU >= 0.5 matching paired it with a true box."""
    return _flagged_boxes(preds, truths, boxlib.prediction_assignment)


CASCADE_INFO = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("window_width", T.IntegerType()),
        T.StructField("window_height", T.IntegerType()),
        T.StructField("n_stages", T.IntegerType()),
        T.StructField("n_stumps", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()),
    ]
)


@arrow_udf(CASCADE_INFO)
def describe_cascade(xml: pa.Array) -> pa.Array:
    """Status (ok, unsupported, malformed), window size and counts of a model file."""
    keys = [f.name for f in CASCADE_INFO.fields]
    out = [dict(zip(keys, cascadelib.describe(doc or ""))) for doc in xml.to_pylist()]
    return pa.array(out, type=pa.struct([("status", pa.string())] + [(k, pa.int32()) for k in keys[1:]]))


RECT = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("x", "y", "w", "h")] + [T.StructField("weight", T.DoubleType())]
)
STUMP = T.StructType(
    [
        T.StructField("stage", T.IntegerType()),
        T.StructField("stump", T.IntegerType()),
        T.StructField("stage_threshold", T.DoubleType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.DoubleType()),
        T.StructField("right", T.DoubleType()),
        T.StructField("rects", T.ArrayType(RECT)),
    ]
)
PA_RECT = pa.struct([(n, pa.int32()) for n in ("x", "y", "w", "h")] + [("weight", pa.float64())])
PA_STUMP = pa.struct(
    [
        ("stage", pa.int32()),
        ("stump", pa.int32()),
        ("stage_threshold", pa.float64()),
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("left", pa.float64()),
        ("right", pa.float64()),
        ("rects", pa.list_(PA_RECT)),
    ]
)


@arrow_udf(T.ArrayType(STUMP))
def cascade_stumps(xml: pa.Array) -> pa.Array:
    """Weak classifiers of a usable model in document order; null otherwise."""
    out = []
    for doc in xml.to_pylist():
        try:
            c = cascadelib.load_usable(doc or "")
        except cascadelib.CascadeError:
            out.append(None)
            continue
        rows = []
        for stage, stump, sthr, feat, thr, left, right, rects in c.stumps():
            rows.append(
                {
                    "stage": stage,
                    "stump": stump,
                    "stage_threshold": sthr,
                    "feature": feat,
                    "threshold": thr,
                    "left": left,
                    "right": right,
                    "rects": [dict(zip(("x", "y", "w", "h", "weight"), r)) for r in rects],
                }
            )
        out.append(rows)
    return pa.array(out, type=pa.list_(PA_STUMP))


def _boxes_array(rows) -> pa.Array:
    return pa.array(rows, type=pa.list_(PA_BOX))


def _equalized(images: pa.Array) -> list[np.ndarray | None]:
    """The equalized gray levels of each valid image, None for others."""
    return [
        np.frombuffer(pixels.equalize(gray_levels(img)), np.uint8).reshape(img["height"], img["width"]) if is_valid(img) else None
        for img in images.to_pylist()
    ]


def _faces(levels: list[np.ndarray], *search) -> list[list[dict]]:
    return [[dict(zip(("x", "y", "width", "height"), f)) for f in faces] for faces in detector.detect_each(levels, *search)]


def detect_udf(model: cascadelib.Cascade, scale_factor=1.1, min_neighbors=3, min_size=None, max_size=None):
    """UDF scoring equalized images with one model; returns merged, clipped boxes.

    The parsed model travels inside the UDF closure, so each task receives it
    once; it is a few kilobytes of arrays.
    """

    @arrow_udf(BOXES)
    def detect_faces(images: pa.Array) -> pa.Array:
        return _boxes_array(_found(images, model, scale_factor, min_neighbors, min_size, max_size))

    return detect_faces


def _found(images: pa.Array, *search) -> list[list[dict] | None]:
    """The faces of each valid image, None for others."""
    levels = _equalized(images)
    found = iter(_faces([x for x in levels if x is not None], *search))
    return [None if x is None else next(found) for x in levels]


OUTLINED = T.StructType([T.StructField("faces", BOXES), T.StructField("result", T.BooleanType())])


def outline_udf(use, *search):
    """UDF that detects faces as ``detect_udf`` does, outlines them in green and hands each valid image on.

    ``use`` gets the row's key, then height, width, channels and data of the outlined image. One Python process does
    it all and holds one outlined image at a time. The result is whether there was an image to hand on.
    """

    @arrow_udf(OUTLINED)
    def outline_faces(images: pa.Array, keys: pa.Array) -> pa.Array:
        found = _found(images, *search)
        for image, key, faces in zip(images, keys, found, strict=True):
            if faces is not None:
                img = image.as_py()
                height, width = img["height"], img["width"]
                use(key.as_py(), height, width, *pixels.draw_outlines(height, width, img["nChannels"], img["data"], faces))
        done = pa.array([faces is not None for faces in found], pa.bool_())
        return pa.StructArray.from_arrays([_boxes_array(found), done], names=["faces", "result"])

    return outline_faces


def raw_hits_udf(model: cascadelib.Cascade):
    """UDF returning the scale-one hits (x, y even) of a model on equalized images."""

    @arrow_udf(BOXES)
    def raw_hits(images: pa.Array) -> pa.Array:
        out = []
        for img in images.to_pylist():
            if not is_valid(img):
                out.append(None)
                continue
            eq = pixels.equalize(gray_levels(img))
            levels = np.frombuffer(eq, dtype=np.uint8).reshape(img["height"], img["width"])
            xs, ys = detector.scan(levels, model, step=2)
            out.append(
                [{"x": int(x), "y": int(y), "width": model.width, "height": model.height} for x, y in zip(xs, ys)]
            )
        return _boxes_array(out)

    return raw_hits


RUN_FACES = T.StructType([T.StructField("setting", T.IntegerType()), T.StructField("faces", BOXES)])


def detect_many_udf(settings: list):
    """UDF scoring each equalized image under several (model, search settings).

    ``settings`` is a list of (model, scale_factor, min_neighbors, min_size,
    max_size); the result has one (setting index, faces) entry per setting, and
    the gray and equalized images are computed once per image.
    """

    @arrow_udf(T.ArrayType(RUN_FACES))
    def detect_all(images: pa.Array) -> pa.Array:
        levels = _equalized(images)
        valid = [x for x in levels if x is not None]
        found = [iter(_faces(valid, *search)) for search in settings]
        out = [None if x is None else [{"setting": k, "faces": next(faces)} for k, faces in enumerate(found)] for x in levels]
        return pa.array(out, type=pa.list_(pa.struct([("setting", pa.int32()), ("faces", pa.list_(PA_BOX))])))

    return detect_all

