"""Box arithmetic shared by the detector and the detection-table jobs.

``group_rectangles`` is the detector's grouping rule: boxes whose four edges
all lie within ``eps * (min(w1, w2) + min(h1, h2)) / 2`` of each other are
similar, clusters are the transitive closure of similarity, each cluster of
``n`` boxes becomes its single-precision mean box and survives when
``n > min_neighbors``; a surviving box lying inside a stronger one (grown by
``eps`` of its size) is dropped.
"""

from __future__ import annotations

import numpy as np

DEFAULT_EPS = 0.2
DEFAULT_MIN_NEIGHBORS = 3


def usable_boxes(boxes) -> np.ndarray:
    """(n, 4) int64 array of boxes with no null field and positive size."""
    rows = []
    for b in boxes if boxes is not None else []:
        if b is None:
            continue
        x, y, w, h = b["x"], b["y"], b["width"], b["height"]
        if x is None or y is None or w is None or h is None:
            continue
        if _isnan(x) or _isnan(y) or _isnan(w) or _isnan(h):
            continue
        if w > 0 and h > 0:
            rows.append((int(x), int(y), int(w), int(h)))
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def _isnan(v) -> bool:
    return isinstance(v, float) and v != v


def similarity_matrix(rects: np.ndarray, eps: float, rows: int | None = None) -> np.ndarray:
    """Whether each box, or each of the first ``rows``, is similar to each of all boxes."""
    x, y, w, h = (rects[:, k].astype(np.float64) for k in range(4))
    delta = eps * (np.minimum(w[:rows, None], w[None, :]) + np.minimum(h[:rows, None], h[None, :])) * 0.5
    x2, y2 = x + w, y + h
    return (
        (np.abs(x[:rows, None] - x[None, :]) <= delta)
        & (np.abs(y[:rows, None] - y[None, :]) <= delta)
        & (np.abs(x2[:rows, None] - x2[None, :]) <= delta)
        & (np.abs(y2[:rows, None] - y2[None, :]) <= delta)
    )


def cluster_labels(rects: np.ndarray, eps: float) -> np.ndarray:
    """Connected-component label (smallest member index) of each box.

    Similar pairs are found block by block after sorting on x (a box can
    only be similar to boxes whose x lies within its reach), and the
    components come from vectorized hooking and pointer jumping, so no
    Python loop runs per pair.
    """
    n = len(rects)
    if n < 2:
        return np.arange(n)
    order = np.argsort(rects[:, 0], kind="stable")
    xs = rects[order, 0]
    max_reach = float((eps * (rects[:, 2] + rects[:, 3]) * 0.5).max())
    block = 64
    src, dst = [], []
    for start in range(0, n, block):
        stop = min(n, start + block)
        hi = int(np.searchsorted(xs, xs[stop - 1] + max_reach, side="right"))
        cand = order[start:hi]
        sim = similarity_matrix(rects[cand], eps, stop - start)
        r, c = np.nonzero(sim)
        keep = r != c
        src.append(cand[r[keep]])
        dst.append(cand[c[keep]])
    a = np.concatenate(src)
    b = np.concatenate(dst)
    parent = np.arange(n)
    while True:
        pa, pb = parent[a], parent[b]
        lo, hi = np.minimum(pa, pb), np.maximum(pa, pb)
        moved = lo != hi
        if not moved.any():
            break
        np.minimum.at(parent, hi[moved], lo[moved])
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    return parent


def mean_box(total: np.ndarray, count: int) -> np.ndarray:
    """round(f32(sum) * f32(1 / n)) per field, half to even."""
    inv = np.float32(1.0 / count)
    return np.rint(total.astype(np.float32) * inv).astype(np.int64)


SMALL_GROUP = 48


def _small_cluster_roots(rects: list, eps: float) -> list[int]:
    """Per box, the smallest index of its cluster, by pairwise tests and union-find.

    For a handful of boxes this is faster than array code; it makes the
    same float64 comparisons as ``similarity_matrix``.
    """
    n = len(rects)
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        xi, yi, wi, hi = rects[i]
        for j in range(i + 1, n):
            xj, yj, wj, hj = rects[j]
            delta = eps * (min(wi, wj) + min(hi, hj)) * 0.5
            if (
                abs(xi - xj) <= delta
                and abs(yi - yj) <= delta
                and abs(xi + wi - xj - wj) <= delta
                and abs(yi + hi - yj - hj) <= delta
            ):
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def _cluster_totals(rects, eps: float) -> list[tuple[np.ndarray, int]]:
    """(sum of member boxes, member count) per cluster, clusters by smallest member index."""
    if isinstance(rects, np.ndarray) and len(rects) > SMALL_GROUP:
        labels = cluster_labels(rects, eps)
        uniq, inverse, counts = np.unique(labels, return_inverse=True, return_counts=True)
        sums = np.zeros((len(uniq), 4), dtype=np.int64)
        np.add.at(sums, inverse, rects)
        return [(sums[k], int(counts[k])) for k in range(len(uniq))]
    rows = rects.tolist() if isinstance(rects, np.ndarray) else rects
    totals: dict[int, list] = {}
    for r, (x, y, w, h) in zip(_small_cluster_roots(rows, eps), rows):
        t = totals.get(r)
        if t is None:
            totals[r] = [x, y, w, h, 1]
        else:
            t[0] += x
            t[1] += y
            t[2] += w
            t[3] += h
            t[4] += 1
    return [(np.array(t[:4], dtype=np.int64), t[4]) for _, t in sorted(totals.items())]


def _as_rects(boxes):
    if isinstance(boxes, np.ndarray):
        return boxes
    if boxes and isinstance(boxes[0], (tuple, list)):
        rects = [tuple(int(v) for v in b) for b in boxes]
        return np.array(rects, dtype=np.int64).reshape(-1, 4) if len(rects) > SMALL_GROUP else rects
    return usable_boxes(boxes)


def _sorted_raw(rects) -> list[tuple[int, int, int, int, int]]:
    out = [(int(r[0]), int(r[1]), int(r[2]), int(r[3]), 1) for r in rects]
    return sorted(out, key=lambda b: (b[1], b[0], b[2], b[3]))


def _kept_boxes(totals, min_neighbors: int, eps: float) -> list[tuple[int, int, int, int, int]]:
    """Mean boxes of clusters with more than ``min_neighbors`` members, minus nested ones.

    A kept box is dropped when it lies inside another kept box grown by
    round(eps * that box's size) on each side, and the other box has more
    than max(3, its own) hits or it has fewer than 3. Means are taken in
    single precision, as ``mean_box`` does, for all clusters at once.
    """
    kept = [(total, n) for total, n in totals if n > min_neighbors]
    if not kept:
        return []
    sums = np.array([t for t, _ in kept], dtype=np.int64).reshape(-1, 4)
    hits = np.array([n for _, n in kept], dtype=np.int64)
    inv = (1.0 / hits).astype(np.float32)
    means = np.rint(sums.astype(np.float32) * inv[:, None]).astype(np.int64)
    x, y, w, h = means[:, 0], means[:, 1], means[:, 2], means[:, 3]
    dx, dy = np.rint(w * eps), np.rint(h * eps)
    inside = (
        (x[:, None] >= (x - dx)[None, :])
        & (y[:, None] >= (y - dy)[None, :])
        & ((x + w)[:, None] <= (x + w + dx)[None, :])
        & ((y + h)[:, None] <= (y + h + dy)[None, :])
        & ((hits[None, :] > np.maximum(3, hits)[:, None]) | (hits < 3)[:, None])
    )
    np.fill_diagonal(inside, False)
    survivors = ~inside.any(axis=1)
    result = [(int(a), int(b), int(c), int(d), int(n)) for (a, b, c, d), n in zip(means[survivors].tolist(), hits[survivors].tolist())]
    return sorted(result, key=lambda b: (b[1], b[0], b[2], b[3]))


def group_rectangles(
    boxes,
    min_neighbors: int = DEFAULT_MIN_NEIGHBORS,
    eps: float = DEFAULT_EPS,
) -> list[tuple[int, int, int, int, int]]:
    """Merged boxes as (x, y, width, height, hits), sorted by (y, x, width, height).

    ``boxes`` is an (n, 4) array, a list of usable (x, y, w, h) tuples, or
    box structs (dicts), of which only usable ones count.
    """
    rects = _as_rects(boxes)
    if len(rects) == 0:
        return []
    if min_neighbors <= 0:
        return _sorted_raw(rects)
    return _kept_boxes(_cluster_totals(rects, eps), min_neighbors, eps)


def group_rectangles_each(boxes, thresholds, eps: float = DEFAULT_EPS) -> list[list[tuple[int, int, int, int, int]]]:
    """``group_rectangles(boxes, m, eps)`` for every m in ``thresholds``, clustering once.

    The clusters (transitive closure of similarity) do not depend on m; only
    which clusters are kept and which kept boxes are nested does.
    """
    rects = _as_rects(boxes)
    if len(rects) == 0:
        return [[] for _ in thresholds]
    totals = None
    out = []
    for m in thresholds:
        if m <= 0:
            out.append(_sorted_raw(rects))
            continue
        if totals is None:
            totals = _cluster_totals(rects, eps)
        out.append(_kept_boxes(totals, m, eps))
    return out


def iou(a, b) -> float:
    ax2, ay2 = a[0] + a[2], a[1] + a[3]
    bx2, by2 = b[0] + b[2], b[1] + b[3]
    iw = max(0, min(ax2, bx2) - max(a[0], b[0]))
    ih = max(0, min(ay2, by2) - max(a[1], b[1]))
    inter = iw * ih
    union = a[2] * a[3] + b[2] * b[3] - inter
    return inter / union if union > 0 else 0.0


def _greedy(preds, truths, threshold: float):
    preds = sorted(preds, key=lambda b: (b[1], b[0], b[2], b[3]))
    truths = sorted(truths, key=lambda b: (b[1], b[0], b[2], b[3]))
    free = [True] * len(truths)
    hit = [False] * len(preds)
    for i, p in enumerate(preds):
        best, best_iou = -1, -1.0
        for k, t in enumerate(truths):
            if free[k]:
                v = iou(p, t)
                if v > best_iou:
                    best, best_iou = k, v
        if best >= 0 and best_iou >= threshold:
            free[best] = False
            hit[i] = True
    return preds, hit, truths, [not f for f in free]


def greedy_assignment(preds, truths, threshold: float = 0.5) -> list[tuple[tuple, bool]]:
    """Each truth box (in (y, x, w, h) order) with whether a prediction took it.

    Predictions in (y, x, w, h) order each take the unmatched truth of greatest
    IoU (ties by the truth's order) when that IoU is at least ``threshold``.
    """
    _, _, truths, taken = _greedy(preds, truths, threshold)
    return list(zip(truths, taken))


def prediction_assignment(preds, truths, threshold: float = 0.5) -> list[tuple[tuple, bool]]:
    """Each prediction (in (y, x, w, h) order) with whether it took a truth box, as above."""
    preds, hit, _, _ = _greedy(preds, truths, threshold)
    return list(zip(preds, hit))


def greedy_match(preds, truths, threshold: float = 0.5) -> tuple[int, int, int]:
    """(tp, fp, fn) of the greedy assignment above."""
    tp = sum(1 for _, taken in greedy_assignment(preds, truths, threshold) if taken)
    return tp, len(preds) - tp, len(truths) - tp
