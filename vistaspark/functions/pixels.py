"""NumPy pixel kernels applied to one image at a time inside Spark tasks.

Every kernel takes and returns plain bytes in the image-row layout
(row-major, channels interleaved B, G, R, A) so that Spark moves images as
ordinary binary columns through Arrow batches.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# BT.601 luma weights in 14-bit fixed point (B, G, R) and the rounding term.
GRAY_WEIGHT_B = 1868
GRAY_WEIGHT_G = 9617
GRAY_WEIGHT_R = 4899
GRAY_ROUND = 8192
GRAY_SHIFT = 14


def as_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def grayscale(height: int, width: int, channels: int, data: bytes) -> bytes:
    """8-bit luma; one-channel images pass through unchanged, alpha is ignored."""
    if channels == 1:
        return bytes(data)
    px = np.frombuffer(data, dtype=np.uint8).reshape(-1, channels).astype(np.int32)
    gray = (
        GRAY_WEIGHT_B * px[:, 0] + GRAY_WEIGHT_G * px[:, 1] + GRAY_WEIGHT_R * px[:, 2] + GRAY_ROUND
    ) >> GRAY_SHIFT
    return gray.astype(np.uint8).tobytes()


def histogram(gray: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(gray, dtype=np.uint8), minlength=256).astype(np.int64)


def equalizing_levels(hist: np.ndarray) -> np.ndarray:
    """The new level of each gray level, from the number of pixels at each.

    Level v maps to round(f32(cdf(v) - m) * f32(f32(255) / f32(N - m))), with m
    the count at the darkest level present; levels of a flat image stay.
    """
    total, present = hist.sum(), np.flatnonzero(hist)
    if len(present) < 2:
        return np.arange(256, dtype=np.uint8)
    darkest = hist[present[0]]
    scale = np.float32(255) / np.float32(total - darkest)
    return np.clip(np.rint((np.cumsum(hist) - darkest).astype(np.float32) * scale), 0, 255).astype(np.uint8)


def equalize(gray: bytes) -> bytes:
    """Histogram equalization with the single-precision scale of the detector."""
    return equalizing_levels(histogram(gray))[np.frombuffer(gray, dtype=np.uint8)].tobytes()


@lru_cache(maxsize=4096)
def resize_axis(src: int, dst: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source indices and 8-bit weights of the fixed-point bilinear rule on one axis."""
    d = np.arange(dst, dtype=np.float64)
    f = (d + 0.5) * (src / dst) - 0.5
    f = np.clip(f, 0.0, src - 1)
    i = np.floor(f).astype(np.int64)
    j = np.minimum(i + 1, src - 1)
    a = np.rint((f - i) * 256).astype(np.int64)
    return i, j, a


def downscale_array(levels: np.ndarray, dh: int, dw: int) -> np.ndarray:
    """Shrink a uint8 image, or each of a stack of them, to (dh, dw) with 8-bit weights per axis."""
    h, w = levels.shape[-2:]
    yi, yj, ya = resize_axis(h, dh)
    xi, xj, xa = resize_axis(w, dw)
    src, ya, xa = levels.astype(np.int32), ya.astype(np.int32)[:, None], xa.astype(np.int32)
    rows = (256 - ya) * src.take(yi, axis=-2) + ya * src.take(yj, axis=-2)
    out = (256 - xa) * rows.take(xi, axis=-1) + xa * rows.take(xj, axis=-1)
    return ((out + 32768) >> 16).astype(np.uint8)


def downscaled_size(height: int, width: int, factor: float) -> tuple[int, int]:
    return int(np.rint(height / factor)), int(np.rint(width / factor))


def downscale(height: int, width: int, gray: bytes, factor: float) -> tuple[int, int, bytes] | None:
    dh, dw = downscaled_size(height, width, factor)
    if dh <= 0 or dw <= 0:
        return None
    levels = np.frombuffer(gray, dtype=np.uint8).reshape(height, width)
    return dh, dw, downscale_array(levels, dh, dw).tobytes()


def gray_moments(gray: bytes) -> tuple[int, int, int, int, int]:
    """(count, sum, sum of squares, min, max) of the gray levels."""
    levels = np.frombuffer(gray, dtype=np.uint8)
    hist = np.bincount(levels, minlength=256).astype(np.int64)
    lv = np.arange(256, dtype=np.int64)
    present = np.flatnonzero(hist)
    return (
        int(levels.size),
        int((hist * lv).sum()),
        int((hist * lv * lv).sum()),
        int(present[0]),
        int(present[-1]),
    )


def draw_outlines(
    height: int,
    width: int,
    channels: int,
    data: bytes,
    boxes,
    color=(0, 255, 0),
) -> tuple[int, bytes]:
    """Draw one-pixel rectangle outlines with inclusive corners.

    One-channel images are promoted to B = G = R first. ``color`` is B, G, R;
    alpha, where present, is set to 255. Outline pixels outside the image are
    dropped. Returns (channels, data).
    """
    img = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        img = np.repeat(img, 3, axis=2)
        channels = 3
    img = img.copy()
    paint = np.array(list(color) + ([255] if channels == 4 else []), dtype=np.uint8)
    for box in boxes if boxes is not None else []:
        x, y, w, h = (box["x"], box["y"], box["width"], box["height"])
        if x is None or y is None or w is None or h is None:
            continue
        x2, y2 = x + w, y + h
        cols = np.arange(max(x, 0), min(x2, width - 1) + 1)
        rows = np.arange(max(y, 0), min(y2, height - 1) + 1)
        for row in (y, y2):
            if 0 <= row < height and cols.size:
                img[row, cols] = paint
        for col in (x, x2):
            if 0 <= col < width and rows.size:
                img[rows, col] = paint
    return channels, img.tobytes()
