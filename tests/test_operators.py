"""DataFrame operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vistaspark.functions import boxes as boxlib
from vistaspark.functions.columns import BOXES, IMAGE
from vistaspark.operators import clusters, detections, labels, stats
from vistaspark.operators import images as ops

UTC = dt.timezone.utc
DETECTIONS = T.StructType(
    [
        T.StructField("detection_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("camera", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("faces", BOXES),
    ]
)


def _box(x, y, w, h):
    return (x, y, w, h)


def _report(i, origin, t, faces, camera="cam-1", run=1, late=0):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=t)
    return (i, run, origin, camera, at, at + dt.timedelta(seconds=late), faces)


def test_image_operators_on_built_rows(spark):
    rows = [
        (("file:///a.png", 1, 2, 3, 16, bytes([255, 0, 0, 10, 20, 30])),),
        (("file:///b.png", 1, 1, 1, 0, bytes([7])),),
        (("file:///bad.png", -1, -1, -1, -1, b""),),
        (("file:///short.png", 2, 2, 3, 16, bytes(5)),),
        (("file:///mode.png", 1, 1, 3, 0, bytes(3)),),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("image", IMAGE)]))
    q = {r.origin: r.reason for r in ops.quarantine(df).collect()}
    assert q == {"file:///bad.png": "undecodable", "file:///short.png": "bad_length", "file:///mode.png": "bad_mode"}
    gray = {r.origin: r.gray for r in ops.to_grayscale(df).select("image.origin", "gray").collect()}
    assert gray["file:///a.png"] == bytes([29, 22]) and gray["file:///b.png"] == bytes([7])
    assert gray["file:///bad.png"] is None
    px = ops.image_pixels(df).orderBy("origin", "y", "x", "c").collect()
    assert [(r.origin[-5:], r.y, r.x, r.c, r.v) for r in px][:4] == [
        ("a.png", 0, 0, 0, 255), ("a.png", 0, 0, 1, 0), ("a.png", 0, 0, 2, 0), ("a.png", 0, 1, 0, 10)
    ]
    assert len(px) == 7


def test_image_pixels_plans_udf_once(spark):
    df = spark.createDataFrame([(("file:///a.png", 1, 1, 1, 0, bytes([1])),)], T.StructType([T.StructField("image", IMAGE)]))
    plan = ops.image_pixels(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def _detections_df(spark, rows):
    return spark.createDataFrame(rows, DETECTIONS)


def test_group_boxes_matches_kernel_and_ignores_copies(spark):
    rng = random.Random(3)
    rows = []
    for i in range(30):
        faces = [_box(rng.randint(0, 40), rng.randint(0, 40), rng.randint(8, 14), rng.randint(8, 14))
                 for _ in range(rng.randint(0, 12))]
        faces += [faces[0]] * 3 if faces else []
        rows.append(_report(i, f"o{i % 4}", i, faces))
    rows.append(rows[0])  # a repeated report
    rows.append(_report(99, "o9", 5, None))
    rows.append(_report(98, "o9", 6, [(1, 1, None, 5)]))
    got = sorted(tuple(r) for r in detections.group_boxes(_detections_df(spark, rows)).collect())
    want = []
    for r in {r[0]: r for r in rows}.values():
        dicts = [dict(zip(("x", "y", "width", "height"), b)) for b in (r[6] or [])]
        want += [(r[0],) + g for g in boxlib.group_rectangles(dicts)]
    assert got == sorted(want)


def test_merge_latest_in_batches_equals_one_shot(spark):
    rows = [
        _report(1, "a", 10, [(0, 0, 10, 10)] * 4),
        _report(2, "a", 20, [(5, 5, 10, 10)] * 5),
        _report(3, "a", 20, [(9, 9, 10, 10)] * 4, late=5),  # same detected_at, later arrival wins
        _report(4, "b", 30, None),
        _report(4, "b", 30, None),
    ]
    full = {r.origin: r for r in detections.merge_latest(_detections_df(spark, rows)).collect()}
    assert full["a"].detection_id == 3 and [tuple(f) for f in full["a"].faces] == [(9, 9, 10, 10)]
    assert full["b"].faces == []
    random.Random(0).shuffle(rows)
    index = None
    for part in (rows[:2], rows[2:3], rows[3:]):
        batch = _detections_df(spark, part)
        merged_input = batch if index is None else batch.unionByName(index)
        index = detections.latest_per(merged_input, "origin", ["run_id", "camera", "faces"]).select(*DETECTIONS.names)
    again = {r.origin: r for r in detections.merge_latest(index).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in full.items()}


def test_similar_pairs_and_components_equal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for origin in ("p", "q"):
        for k in range(120):
            cx, cy = rng.choice([(10, 10), (60, 15), (30, 70), (200, 200)])
            s = rng.choice([12, 13, 14, 20, 30, 45])
            rows.append((origin, k, cx + rng.randint(-4, 4), cy + rng.randint(-4, 4), s, s + rng.randint(-2, 2)))
    df = spark.createDataFrame(rows, "origin string, node long, x int, y int, width int, height int")
    pairs = {(r.origin, r.id_a, r.id_b) for r in clusters.similar_box_pairs(df, "origin", "node", 0.2).collect()}
    want = set()
    for o in ("p", "q"):
        items = [r for r in rows if r[0] == o]
        rect = np.array([r[2:] for r in items], dtype=np.int64)
        sim = boxlib.similarity_matrix(rect, 0.2)
        for i, j in itertools.combinations(range(len(items)), 2):
            if sim[i, j]:
                a, b = sorted((items[i][1], items[j][1]))
                want.add((o, a, b))
    assert pairs == want
    edges = spark.createDataFrame([(a + (0 if o == "p" else 1000), b + (0 if o == "p" else 1000)) for o, a, b in want], "u long, v long")
    comp = {r.node: r.label for r in clusters.connected_components(edges).collect()}
    for o, off in (("p", 0), ("q", 1000)):
        items = [r for r in rows if r[0] == o]
        rect = np.array([r[2:] for r in items], dtype=np.int64)
        labels_bf = boxlib.cluster_labels(rect, 0.2)
        for i, j in itertools.combinations(range(len(items)), 2):
            same_bf = labels_bf[i] == labels_bf[j]
            li = comp.get(items[i][1] + off, items[i][1] + off)
            lj = comp.get(items[j][1] + off, items[j][1] + off)
            assert same_bf == (li == lj)


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for k in range(150):
        w = rng.choice([10, 11, 12, 20, 21, 40])
        rows.append(("o", k, rng.randint(0, 30), rng.randint(0, 30), w, w + rng.randint(-1, 1)))
    df = spark.createDataFrame(rows, "origin string, id long, x int, y int, width int, height int")
    got = {(r.id_a, r.id_b) for r in clusters.overlapping_box_pairs(df, "origin", "id", 0.8).collect()}
    want = set()
    for a, b in itertools.combinations(rows, 2):
        if boxlib.iou(a[2:], b[2:]) >= 0.8:
            want.add(tuple(sorted((a[1], b[1]))))
    assert got == want and want


def test_nearest_rank_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vals = {"hot": rng.integers(0, 10**9, 3000), "cold": rng.integers(0, 50, 7), "one": np.array([42])}
    rows = [(k, int(v)) for k, arr in vals.items() for v in arr]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.p50, r.p95) for r in stats.nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95}).collect()}
    for k, arr in vals.items():
        s = np.sort(arr)
        n = len(s)
        want = (n, int(s[(50 * n + 99) // 100 - 1]), int(s[(95 * n + 99) // 100 - 1]))
        assert got[k] == want


def test_gap_sessions_equal_sequential_scan(spark):
    rng = random.Random(2)
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    times = sorted(rng.randint(0, 20000) for _ in range(300)) + [40000, 40000 + 1800, 40000 + 3601]
    rows = [("c", base + dt.timedelta(seconds=t), f"o{t % 7}") for t in times]
    df = spark.createDataFrame(rows, "k string, t timestamp, o string")
    got = sorted((r.session_start, r.n_events, r.n_distinct)
                 for r in stats.gap_sessions(df, "k", "t", 1800, "o").collect())
    want, cur = [], None
    for t, _, o in sorted((r[1], 0, r[2]) for r in rows):
        if cur is None or (t - cur["last"]).total_seconds() > 1800:
            cur = {"start": t, "last": t, "n": 0, "o": set()}
            want.append(cur)
        cur["last"] = t
        cur["n"] += 1
        cur["o"].add(o)
    want = sorted((w["start"].replace(tzinfo=None), w["n"], len(w["o"])) for w in want)
    got = [(g[0].replace(tzinfo=None), g[1], g[2]) for g in got]
    assert got == want


def test_clean_annotations_and_labels(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [
        (1, "o", 1, 1, 10, 10, " Face ", "ann-1", at),
        (1, "o", 1, 1, 10, 10, " Face ", "ann-1", at),
        (2, "o", 1, 1, None, 10, "face", "ann-1", at),
        (3, "o", 1, 1, 10, 10, "person", "ann-1", at),
        (4, "o", 1, 1, 10, 0, "ignore", "ann-2", at),
        (5, "p", -3, 2, 10, 10, "NOT_FACE", "ann-2", at),
    ]
    schema = "annotation_id long, origin string, x int, y int, width int, height int, label string, annotator string, created_at timestamp"
    df = spark.createDataFrame(rows, schema)
    clean = {r.annotation_id: r.label for r in labels.clean_annotations(df).collect()}
    assert clean == {1: "face", 5: "not_face"}
    assert {r.annotation_id for r in labels.quarantined_annotations(df).collect()} == {2, 3, 4}


def _boxes_near(rng, n: int, at: int, size: int, spread: int) -> list[tuple[int, int, int, int]]:
    near = lambda c: int(c + rng.integers(-spread, spread + 1))
    return [(near(at), near(at), max(1, near(size)), max(1, near(size))) for _ in range(n)]


def test_clusters_of_boxes_equal_brute_force(spark):
    """Few boxes, dense spots, spots whose boxes are only just similar or just not, and sizes from one pixel on."""
    from vistaspark.functions.boxes import cluster_labels

    rng = np.random.default_rng(8)
    groups = {"one": [(5, 5, 9, 9)], "tiny": _boxes_near(rng, 60, 20, 2, 4)}
    for k in range(12):
        size = int(rng.integers(10, 200))
        step = size * (0.2 + 0.02 * k)
        groups[f"spots{k}"] = [b for j in range(4) for b in _boxes_near(rng, 60, 300 + int(j * step), size, k % 5)]
        groups[f"wide{k}"] = _boxes_near(rng, 80, 200, size, size)
    rows, want = [], {}
    for name, boxes in groups.items():
        boxes = sorted(set(boxes))
        first = len(rows)
        rows += [(name, *b, first + i) for i, b in enumerate(boxes)]
        want |= {first + i: first + int(r) for i, r in enumerate(cluster_labels(np.array(boxes), 0.2))}
    nodes = spark.createDataFrame(rows, "g string, x int, y int, width int, height int, node long")
    found = clusters.cluster_boxes(nodes, "g", "node", 0.2)
    assert {r.node: r.label for r in found.collect()} == want
    assert len(set(want.values())) > len(groups)
    assert clusters.cluster_boxes(nodes.limit(0), "g", "node", 0.2).count() == 0


def test_a_hundred_thousand_boxes_in_one_spot(spark):
    box = [(F.lit(500) + F.pmod(F.floor(F.col("id") / 18**k), F.lit(18))).cast("int").alias(c) for k, c in enumerate(("x", "y", "width", "height"))]
    nodes = spark.range(100_000).select(F.lit("g").alias("g"), *box, F.col("id").alias("node"))
    found = clusters.cluster_boxes(nodes, "g", "node", 0.2)
    assert found.groupBy("label").count().collect() == [(0, 100_000)]


def test_next_in_group_equals_window_lead(spark):
    from pyspark.sql import Window

    from vistaspark.operators.ordered import next_in_group

    rng = random.Random(4)
    rows = [("hot", rng.randint(0, 50), k) for k in range(400)]  # one group holds most rows
    rows += [(f"g{k % 7}", rng.randint(0, 50), 1000 + k) for k in range(60)]
    df = spark.createDataFrame(rows, "g string, t int, id long")
    got = sorted(tuple(r) for r in next_in_group(df, "g", ["t", "id"], "t", "nxt", num_partitions=6).collect())
    w = Window.partitionBy("g").orderBy("t", "id")
    want = sorted(tuple(r) for r in df.withColumn("nxt", F.lead("t").over(w)).collect())
    assert got == want


def test_truth_outcomes_equal_greedy_assignment(spark):
    rng = random.Random(11)

    def boxes(n):
        return [(rng.randint(0, 40), rng.randint(0, 40), rng.randint(8, 30), rng.randint(8, 30)) for _ in range(n)]

    truths = {"a": boxes(5), "b": boxes(1), "e": []}
    preds = [
        (1, "a", truths["a"][:3] + boxes(2)),
        (2, "a", [(x + 1, y, w, h) for x, y, w, h in truths["a"]]),
        (1, "b", []),
        (1, "c", boxes(2)),  # origin without labels: not evaluated
        (1, "e", boxes(1)),  # labelled image without faces: no face rows
    ]
    p = spark.createDataFrame(
        [(r, o, [dict(zip(("x", "y", "width", "height"), b)) for b in f], 0) for r, o, f in preds],
        T.StructType(
            [
                T.StructField("run_id", T.LongType()),
                T.StructField("origin", T.StringType()),
                T.StructField("faces", BOXES),
                T.StructField("min_neighbors", T.IntegerType()),
            ]
        ),
    )
    t = spark.createDataFrame(
        [(o, [dict(zip(("x", "y", "width", "height"), b)) for b in f]) for o, f in truths.items()],
        T.StructType([T.StructField("origin", T.StringType()), T.StructField("truth", BOXES)]),
    )
    got = sorted(
        (r.run_id, r.origin, (r.x, r.y, r.width, r.height), r.matched)
        for r in labels.truth_outcomes(p, t).collect()
    )
    want = sorted(
        (run, origin, box, taken)
        for run, origin, faces in preds
        if origin in truths
        for box, taken in boxlib.greedy_assignment(faces, truths[origin])
    )
    assert got == want
    assert any(taken for *_, taken in want) and not all(taken for *_, taken in want)
    got_p = sorted(
        (r.run_id, r.origin, (r.x, r.y, r.width, r.height), r.matched)
        for r in labels.prediction_outcomes(p, t).collect()
    )
    want_p = sorted(
        (run, origin, box, hit)
        for run, origin, faces in preds
        if origin in truths
        for box, hit in boxlib.prediction_assignment(faces, truths[origin])
    )
    assert got_p == want_p
    assert sum(h for *_, h in want_p) == sum(k for *_, k in want)


def test_stale_entries_equal_brute_force(spark):
    f = "file:///mnt/frames"
    reports = [
        _report(1, f"{f}/cam-1/d/u/a.png", 10, [], run=1),
        _report(1, f"{f}/cam-1/d/u/a.png", 10, [], run=1),  # the same report twice
        _report(2, f"{f}/cam-1/d/u/b.png", 50, [], run=2),
        _report(3, f"{f}/cam-1/d/u/b.png", 20, [], run=1),
        _report(4, f"{f}/cam-2/d/u/c.png", 30, [], camera=None, run=1),
        _report(5, "file:///elsewhere/d.png", 40, [], camera="cam-2", run=3),
        _report(6, "file:///elsewhere/e.png", 40, [], camera=None, run=1),  # no camera at all
        _report(7, f"{f}/cam-2/d/u/g.png", 60, [], run=9),  # run missing from the run table
        _report(8, f"{f}/cam-3/d/u/h.png", 60, [], run=4),
        _report(9, f"{f}/cam-3/d/u/i.png", 60, [], run=5),  # run 5 starts with run 4
    ]
    det_df = spark.createDataFrame(reports, DETECTIONS)
    t0 = dt.datetime(2026, 2, 1, tzinfo=UTC)
    starts = {1: t0, 2: t0 + dt.timedelta(days=1), 3: t0 + dt.timedelta(days=2), 4: t0, 5: t0}
    runs = spark.createDataFrame([(r, s) for r, s in starts.items()], "run_id long, started_at timestamp")

    def camera_of(origin, reported):
        return origin.split("/")[5] if origin.startswith(f"{f}/") else reported

    latest, seen = {}, {}
    for i, run, origin, camera, at, received in {r[:6] for r in reports}:
        cam = camera_of(origin, camera)
        if cam is not None and run in starts:
            seen.setdefault(cam, set()).add(run)
        if origin not in latest or (at, received, i) > latest[origin][0]:
            latest[origin] = ((at, received, i), run, cam)
    newest = {c: max((starts[r], r) for r in rs) for c, rs in seen.items()}
    want = sorted(
        (origin, cam, run, newest[cam][1])
        for origin, (_, run, cam) in latest.items()
        if cam in newest and run in starts and starts[run] < newest[cam][0]
    )
    got = sorted(
        (r.origin, r.camera, r.run_id, r.newest_run_id)
        for r in detections.stale_entries(det_df, runs).collect()
    )
    assert got == want
    assert {o for o, *_ in want} == {f"{f}/cam-1/d/u/a.png", f"{f}/cam-2/d/u/c.png"}
    shuffled = detections.stale_entries(det_df, runs, max_broadcast_rows=1).collect()
    assert sorted((r.origin, r.camera, r.run_id, r.newest_run_id) for r in shuffled) == want


def test_annotator_agreement_equals_brute_force(spark, scratch):
    from vistaspark.plans import label_jobs

    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [
        (1, "o1", 10, 10, 20, 20, "face", "ann-a", at),
        (2, "o1", 11, 10, 20, 20, " FACE ", "ann-b", at),  # agrees with 1
        (3, "o1", 60, 60, 20, 20, "face", "ann-a", at),  # ann-b has nothing near it
        (3, "o1", 60, 60, 20, 20, "face", "ann-a", at),  # repeated row
        (4, "o2", 0, 0, 30, 30, "face", "ann-a", at),
        (5, "o2", 0, 0, 5, 5, "not_face", "ann-c", at),  # shares o2 without faces
        (6, "o3", 5, 5, 16, 16, "face", "ann-b", at),
        (7, "o3", 5, 5, 16, 16, "face", "ann-c", at),
        (8, "o3", 6, 5, 16, 16, "face", "ann-b", at),  # same annotator twice: not an agreement
        (9, "o3", 40, 40, 10, None, "face", "ann-a", at),  # unusable box: ann-a did not label o3
        (10, "o4", 1, 1, 10, 10, "face", None, at),  # no annotator
    ]
    schema = "annotation_id long, origin string, x int, y int, width int, height int, label string, annotator string, created_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "annotations.parquet"))
    got = {
        (r.annotator_a, r.annotator_b): (r.shared_images, r.faces_a, r.agreed)
        for r in label_jobs.annotator_agreement(spark, scratch).collect()
    }

    clean = {}
    for i, o, x, y, w, h, label, ann, _ in rows:
        if ann is not None and w and h and w > 0 and h > 0:
            clean[i] = (o, (x, y, w, h), label.strip().lower(), ann)
    labelled = {}
    for o, _, _, ann in clean.values():
        labelled.setdefault(ann, set()).add(o)
    want = {}
    for a in labelled:
        for b in labelled:
            shared = labelled[a] & labelled[b]
            if a == b or not shared:
                continue
            mine = [(o, box) for o, box, lab, ann in clean.values() if ann == a and lab == "face" and o in shared]
            theirs = [(o, box) for o, box, lab, ann in clean.values() if ann == b and lab == "face"]
            agreed = sum(any(o == p and boxlib.iou(box, q) >= 0.5 for p, q in theirs) for o, box in mine)
            want[(a, b)] = (len(shared), len(mine), agreed)
    assert got == want
    assert want[("ann-a", "ann-b")] == (1, 2, 1) and want[("ann-b", "ann-c")] == (1, 2, 2)
    assert want[("ann-a", "ann-c")] == (1, 1, 0) and ("ann-a", "ann-a") not in want


def test_match_counts_by_threshold_equal_one_threshold_at_a_time(spark):
    rng = random.Random(21)

    def cluster(x, y, s, n):
        return [(x + rng.randint(-1, 1), y + rng.randint(-1, 1), s + rng.randint(0, 2), s + rng.randint(0, 2)) for _ in range(n)]

    truths = {"a": [(10, 10, 20, 20), (60, 10, 24, 24)], "b": [(5, 5, 16, 16)], "c": []}
    preds = [
        (1, "a", cluster(10, 10, 20, 5) + cluster(60, 10, 24, 2) + cluster(30, 40, 12, 4)),
        (2, "a", cluster(11, 9, 20, 7)),
        (1, "b", []),
        (2, "b", None),
        (1, "c", cluster(0, 0, 14, 3)),
        (1, "d", cluster(0, 0, 14, 9)),  # unlabelled image: not scored
    ]
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("origin", T.StringType()),
            T.StructField("faces", BOXES),
        ]
    )
    p = spark.createDataFrame(
        [(r, o, None if f is None else [dict(zip(("x", "y", "width", "height"), b)) for b in f]) for r, o, f in preds],
        schema,
    )
    t = spark.createDataFrame(
        [(o, [dict(zip(("x", "y", "width", "height"), b)) for b in f]) for o, f in truths.items()],
        T.StructType([T.StructField("origin", T.StringType()), T.StructField("truth", BOXES)]),
    )
    counted = labels.match_counts_by_threshold(p, t, range(7))
    got = sorted(tuple(r) for r in counted.select("run_id", "origin", "m", "tp", "fp", "fn").collect())
    want = []
    for m in range(7):
        one = labels.match_to_labels(p.withColumn("min_neighbors", F.lit(m)), t).drop("min_neighbors")
        want += [(r.run_id, r.origin, m, r.tp, r.fp, r.fn) for r in one.collect()]
    assert got == sorted(want)
    assert len({(tp, fp) for *_, tp, fp, _ in want}) > 2


def test_history_merged_in_batches_in_any_order_equals_one_shot(spark):
    from vistaspark.operators.history import HISTORY_COLUMNS, face_history, merge_history

    rng = random.Random(13)
    hit = {"x": 1, "y": 1, "width": 10, "height": 10}
    rows = []
    for i in range(300):
        origin = "hot" if i % 3 else f"o{i % 11}"
        rows.append(_report(i, origin, rng.randint(0, 40) * 60, [hit] * rng.randint(0, 5), late=rng.randint(0, 3)))
    rows += rows[:20]  # repeated reports
    batches = [rows[k::3] for k in range(3)]

    def table(df):
        return sorted(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())

    stored = None
    for k in (2, 0, 1, 0):  # the last merge repeats a batch
        stored = merge_history(stored, spark.createDataFrame(batches[k], DETECTIONS))
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    want = table(face_history(spark.createDataFrame(rows, DETECTIONS)))
    assert table(stored) == want
    current = [r for r in want if r[5]]
    assert len(current) == len({r[0] for r in want})


def test_split_valid_writes_quarantine_and_passes_valid_rows(spark, scratch):
    rows = [
        (("file:///a.png", 1, 2, 3, 16, bytes([255, 0, 0, 10, 20, 30])),),
        (("file:///b.png", 1, 1, 1, 0, bytes([7])),),
        (("file:///bad.png", -1, -1, -1, -1, b""),),
        (("file:///short.png", 2, 2, 3, 16, bytes(5)),),
        (("file:///size.png", 0, 2, 1, 0, b""),),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("image", IMAGE)]))
    target = os.path.join(scratch, "quarantine")
    valid = ops.split_valid(df, target)
    assert sorted(tuple(r.image) for r in valid.collect()) == sorted(r[0] for r in rows[:2])
    held = {r.origin: (r.reason, r.n_bytes) for r in spark.read.parquet(target).collect()}
    assert held == {"file:///bad.png": ("undecodable", 0), "file:///short.png": ("bad_length", 5), "file:///size.png": ("bad_size", 0)}
