"""Pixel, codec, grouping and cascade kernels on small hand-made inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vistaspark.functions import boxes, pixels


def B(x, y, w, h):
    return {"x": x, "y": y, "width": w, "height": h}


def test_grayscale_weights():
    data = bytes([255, 0, 0, 0, 255, 0, 0, 0, 255, 255, 255, 255, 10, 20, 30])
    assert list(pixels.grayscale(1, 5, 3, data)) == [29, 150, 76, 255, 22]
    assert list(pixels.grayscale(1, 1, 3, bytes([0, 15, 106]))) == [40]


def test_grayscale_ignores_alpha_and_keeps_gray():
    assert list(pixels.grayscale(1, 1, 4, bytes([10, 20, 30, 0]))) == [22]
    assert pixels.grayscale(1, 2, 1, bytes([7, 9])) == bytes([7, 9])


@given(st.integers(0, 255))
def test_grayscale_of_neutral_is_identity(v):
    assert pixels.grayscale(1, 1, 3, bytes([v, v, v])) == bytes([v])


@pytest.mark.parametrize(
    "levels, expected",
    [
        ([7, 7, 7, 7], [7, 7, 7, 7]),
        ([10, 20, 30, 40], [0, 85, 170, 255]),
        ([0, 1, 2, 3, 4, 5, 6], [0, 42, 85, 128, 170, 212, 255]),
    ],
)
def test_equalize(levels, expected):
    assert list(pixels.equalize(bytes(levels))) == expected


def test_equalize_single_precision():
    assert pixels.equalize(bytes(range(15)))[7] == 127


@settings(max_examples=50)
@given(st.lists(st.integers(0, 255), min_size=1, max_size=200))
def test_equalize_laws(levels):
    out = np.frombuffer(pixels.equalize(bytes(levels)), np.uint8)
    src = np.array(levels)
    order = np.argsort(src, kind="stable")
    assert np.all(np.diff(out[order].astype(int)) >= 0)
    if len(set(levels)) > 1:
        assert out[src == src.max()].min() == 255
        assert out[src == src.min()].max() == 0


def test_histogram_counts_add_up():
    g = bytes([0, 0, 5, 255])
    h = pixels.histogram(g)
    assert h.sum() == 4 and h[0] == 2 and h[5] == 1 and h[255] == 1


def test_downscale_rule_by_hand():
    levels = np.arange(16, dtype=np.uint8).reshape(4, 4) * 10
    out = pixels.downscale_array(levels, 2, 2)
    # source position (d + 0.5) * 2 - 0.5 = 0.5 and 2.5: halfway weights 128 / 128.
    expected = np.array([[25, 45], [105, 125]])
    assert out.tolist() == expected.tolist()
    assert pixels.downscaled_size(24, 40, 1.5) == (16, 27)


def test_draw_outlines_inclusive_and_clipped():
    ch, data = pixels.draw_outlines(6, 6, 3, bytes(108), [B(1, 1, 3, 3)])
    a = np.frombuffer(data, np.uint8).reshape(6, 6, 3)
    assert ch == 3 and int((a[:, :, 1] == 255).sum()) == 12
    assert int(a[:, :, 0].sum()) == 0 and int(a[:, :, 2].sum()) == 0
    ch, data = pixels.draw_outlines(6, 6, 3, bytes(108), [B(3, 3, 3, 3)])
    a = np.frombuffer(data, np.uint8).reshape(6, 6, 3)
    assert int((a[:, :, 1] == 255).sum()) == 5


def test_draw_promotes_gray_and_sets_alpha():
    ch, data = pixels.draw_outlines(2, 2, 1, bytes([9, 9, 9, 9]), [])
    assert ch == 3 and data == bytes([9] * 12)
    ch, data = pixels.draw_outlines(3, 3, 4, bytes(36), [B(0, 0, 2, 2)])
    a = np.frombuffer(data, np.uint8).reshape(3, 3, 4)
    assert a[0, 0].tolist() == [0, 255, 0, 255] and a[1, 1].tolist() == [0, 0, 0, 0]


def test_group_rectangles_by_hand():
    assert boxes.group_rectangles([B(0, 0, 10, 10)] * 3) == []
    assert boxes.group_rectangles([B(0, 0, 10, 10)] * 4) == [(0, 0, 10, 10, 4)]
    assert boxes.group_rectangles([B(x, 0, 20, 20) for x in (0, 4, 8, 12)]) == [(6, 0, 20, 20, 4)]
    big, small = B(0, 0, 60, 60), B(20, 20, 20, 20)
    assert boxes.group_rectangles([big] * 5 + [small] * 4) == [(0, 0, 60, 60, 5)]
    assert len(boxes.group_rectangles([big] * 4 + [small] * 4)) == 2


def test_group_rectangles_planted_patterns():
    hits = [(2, 4), (4, 4), (2, 6), (4, 6)]
    assert boxes.group_rectangles([B(x, y, 12, 12) for x, y in hits]) == [(3, 5, 12, 12, 4)]
    hits = [(4, 4), (2, 6), (4, 6), (6, 6), (4, 8), (14, 4), (14, 6), (14, 8),
            (22, 4), (24, 4), (22, 6), (24, 6), (26, 6), (24, 8)]
    got = boxes.group_rectangles([B(x, y, 12, 12) for x, y in hits])
    assert [g[:4] for g in got] == [(4, 6, 12, 12), (24, 6, 12, 12)]


def test_group_rectangles_skips_unusable_boxes():
    rows = [B(0, 0, 10, 10)] * 4 + [B(0, 0, None, 10), B(1, 1, 0, 5), B(1, 1, -3, 5), None]
    assert boxes.group_rectangles(rows) == [(0, 0, 10, 10, 4)]
    assert boxes.group_rectangles(rows, 0) == [(0, 0, 10, 10, 1)] * 4
    assert boxes.group_rectangles(None) == [] and boxes.group_rectangles([]) == []


def _closure_labels(rects, eps):
    n = len(rects)
    sim = boxes.similarity_matrix(rects, eps) if n else np.zeros((0, 0), bool)
    labels = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if sim[i, j] and labels[j] < labels[i]:
                    labels[i] = labels[j]
                    changed = True
    return labels


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 60), st.integers(-5, 60), st.integers(1, 30), st.integers(1, 30)),
                max_size=40))
def test_cluster_labels_equal_brute_force_closure(raw):
    rects = np.array(raw, dtype=np.int64).reshape(-1, 4)
    got = boxes.cluster_labels(rects, 0.2)
    want = _closure_labels(rects, 0.2)
    # Same partition: labels agree up to renaming.
    pairs = {(int(a), int(b)) for a, b in zip(got, want)}
    assert len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def test_greedy_match():
    truth = [(0, 0, 10, 10), (50, 50, 10, 10)]
    preds = [(1, 1, 10, 10), (100, 100, 5, 5)]
    assert boxes.greedy_match(preds, truth) == (1, 1, 1)
    assert boxes.greedy_match([], truth) == (0, 0, 2)
    assert boxes.greedy_match(preds, []) == (0, 2, 0)


TOY = """<?xml version="1.0"?>
<opencv_storage><cascade>
  <stageType>BOOST</stageType><featureType>HAAR</featureType>
  <height>12</height><width>12</width>
  <stages>
    <_><stageThreshold>0.5</stageThreshold><weakClassifiers>
      <_><internalNodes>0 -1 0 0.15</internalNodes><leafValues>0. 1.</leafValues></_></weakClassifiers></_>
    <_><stageThreshold>0.5</stageThreshold><weakClassifiers>
      <_><internalNodes>0 -1 1 0.15</internalNodes><leafValues>0. 1.</leafValues></_></weakClassifiers></_>
    <_><stageThreshold>0.5</stageThreshold><weakClassifiers>
      <_><internalNodes>0 -1 2 0.05</internalNodes><leafValues>0. 1.</leafValues></_></weakClassifiers></_>
  </stages>
  <features>
    <_><rects><_>0 6 4 6 1.</_><_>0 0 4 6 -1.</_></rects><tilted>0</tilted></_>
    <_><rects><_>8 6 4 6 1.</_><_>8 0 4 6 -1.</_></rects><tilted>0</tilted></_>
    <_><rects><_>4 0 4 6 3.</_><_>0 0 12 6 -1.</_></rects><tilted>0</tilted></_>
  </features>
</cascade></opencv_storage>"""


def _pattern_image(width=40, height=30, x0=5, y0=6):
    img = np.full((height, width), 100, dtype=np.uint8)
    img += (np.add.outer(np.arange(height) * 13, np.arange(width) * 7) % 16).astype(np.uint8)
    img[y0 : y0 + 12, x0 : x0 + 12] = 200
    img[y0 : y0 + 6, x0 : x0 + 4] = 20
    img[y0 : y0 + 6, x0 + 8 : x0 + 12] = 20
    return img


def _brute_force_scan(levels, model, step):
    h, w = levels.shape
    W, H = model.width, model.height
    out = []
    for y in range(0, h - H + 1, step):
        for x in range(0, w - W + 1, step):
            win = levels[y : y + H, x : x + W].astype(np.int64)
            inner = win[1:-1, 1:-1]
            area = inner.size
            nf = np.sqrt(max(area * (inner * inner).sum() - inner.sum() ** 2, 0))
            if not nf > 10 * area:
                continue
            ok = True
            for s in range(model.n_stages):
                total = 0.0
                for k in np.flatnonzero(model.stage_of_stump == s):
                    v = sum(wt * win[ry : ry + rh, rx : rx + rw].sum() for rx, ry, rw, rh, wt in
                            model.features[model.stump_feature[k]]) / nf
                    total += model.stump_left[k] if v < model.stump_threshold[k] else model.stump_right[k]
                if total < model.stage_thresholds[s] - 1e-5:
                    ok = False
                    break
            if ok:
                out.append((x, y))
    return out


def test_small_grouping_path_equals_array_path(monkeypatch):
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(0, 70)
        seeds = [(rng.randint(-5, 60), rng.randint(-5, 60), rng.randint(5, 40), rng.randint(5, 40)) for _ in range(1 + n // 5)]
        rects = []
        for _ in range(n):
            x, y, w, h = rng.choice(seeds)
            rects.append((x + rng.randint(-3, 3), y + rng.randint(-3, 3), max(1, w + rng.randint(-3, 3)), max(1, h + rng.randint(-3, 3))))
        arr = np.array(rects, dtype=np.int64).reshape(-1, 4)
        for m in (0, 1, 3):
            small = boxes.group_rectangles(rects, m)
            with monkeypatch.context() as patch:
                patch.setattr(boxes, "SMALL_GROUP", -1)
                assert small == boxes.group_rectangles(arr, m)


def test_box_rows_keep_usable_boxes_only():
    import pyarrow as pa

    from vistaspark.functions import udfs

    box = pa.struct([(k, pa.int32()) for k in ("x", "y", "width", "height")])
    arr = pa.array(
        [
            None,
            [],
            [{"x": 1, "y": 2, "width": None, "height": 3}, None, {"x": -2, "y": 0, "width": 4, "height": 4},
             {"x": 0, "y": 0, "width": 0, "height": 4}],
            [{"x": 5, "y": 6, "width": 7, "height": 8}],
        ],
        type=pa.list_(box),
    )
    assert udfs.box_rows(arr) == [[], [], [(-2, 0, 4, 4)], [(5, 6, 7, 8)]]
    assert udfs.box_rows(arr.slice(2)) == [[(-2, 0, 4, 4)], [(5, 6, 7, 8)]]
    for row in arr.to_pylist():
        assert boxes.usable_boxes(row).tolist() == [list(b) for b in udfs.box_rows(pa.array([row], type=arr.type))[0]]


def test_grouping_for_many_thresholds_equals_one_at_a_time():
    rng = random.Random(8)
    for _ in range(200):
        seeds = [(rng.randint(0, 50), rng.randint(0, 50), rng.randint(6, 30), rng.randint(6, 30)) for _ in range(3)]
        rects = []
        for _ in range(rng.randint(0, 60)):
            x, y, w, h = rng.choice(seeds)
            rects.append((x + rng.randint(-2, 2), y + rng.randint(-2, 2), w + rng.randint(0, 3), h + rng.randint(0, 3)))
        ms = list(range(7))
        assert boxes.group_rectangles_each(rects, ms) == [boxes.group_rectangles(rects, m) for m in ms]
        dicts = [B(*r) for r in rects] + [B(1, 1, None, 4)]
        assert boxes.group_rectangles_each(dicts, ms) == [boxes.group_rectangles(dicts, m) for m in ms]
