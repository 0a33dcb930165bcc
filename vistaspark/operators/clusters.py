"""Distributed box matching and clustering without all-pairs comparisons.

Candidate pairs come from a spatial hash join: boxes are put in size bands
and a grid whose cell size follows the band, so any two boxes that can be
similar share a band pair and sit in neighbouring cells. The join therefore
emits a bounded number of candidates per box (limited by geometry, not by how
many boxes an image holds), and the exact test runs on those candidates only.

Clusters are connected components of the similarity graph, found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is a few joins
and aggregations, and the number of rounds grows with the logarithm of the
component size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.sources.tables import materialize, write_and_read

MAX_BAND = 64


def _band(size_col, ratio: float):
    """floor(log_ratio(size)), for positive sizes."""
    return F.floor(F.log(float(ratio), size_col.cast("double"))).cast("int")


def _cell_sizes(ratio: float, factor: float, offset: int):
    """Map band -> cell size ceil(factor * ratio^(band + offset)) + 1.

    The extra pixel keeps the bound safe against rounding in the band logarithm.
    """
    # Box sides are 32-bit integers, so no band lies beyond log_ratio(2^31).
    top = min(MAX_BAND, math.ceil(31 * math.log(2) / math.log(ratio)) + 1)
    pairs = []
    for b in range(-1, top + 1):
        pairs += [F.lit(b), F.lit(math.ceil(factor * ratio ** (b + offset)) + 1)]
    return F.create_map(*pairs)


def _cell(edge, reach):
    """The cell of a coordinate. Cells are four times as wide as boxes reach, so most reach only one or two."""
    return F.floor(edge.cast("long") / (reach * 4))


def _cells_within(low, high, reach):
    """All cells that hold a coordinate within ``reach`` of the span from ``low`` to ``high``."""
    return F.sequence(_cell(low.cast("long") - reach, reach), _cell(high.cast("long") + reach, reach))


def similar_box_pairs(boxes: DataFrame, group_col: str, id_col: str, eps: float) -> DataFrame:
    """Pairs (id_a < id_b) of boxes in the same group whose four edges all lie
    within eps * (min(w_a, w_b) + min(h_a, h_b)) / 2 of each other.

    Similar boxes have mean sizes s = (w + h) / 2 within a factor 1 + 2 eps and
    edge offsets below eps * min(s), so bands of ratio 1 + 2 eps and cells of
    eps * ratio^(band + 1) pixels bring every similar pair into adjacent cells
    under the lower band of the two.
    """
    ratio = 1.0 + 2.0 * eps
    s = (F.col("width") + F.col("height")).cast("double") / 2.0
    base = boxes.select(group_col, id_col, "x", "y", "width", "height").withColumn("band", _band(s, ratio))
    cells = _cell_sizes(ratio, eps, 1)

    def keyed(df, bases):
        rows = df.withColumn("kb", F.explode(F.array(*[F.col("band") - d for d in bases])))
        size = cells[F.col("kb")]
        return rows.withColumn("gx", F.floor(F.col("x") / size)).withColumn("gy", F.floor(F.col("y") / size))

    homes = keyed(base, (0, 1))
    probes = (
        keyed(base, (0, 1))
        .withColumn("dx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        .withColumn("dy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        .withColumn("gx", F.col("gx") + F.col("dx"))
        .withColumn("gy", F.col("gy") + F.col("dy"))
    )
    a = probes.select(
        group_col, "kb", "gx", "gy",
        *[F.col(c).alias(c + "_a") for c in (id_col, "x", "y", "width", "height")],
    )
    b = homes.select(
        group_col, "kb", "gx", "gy",
        *[F.col(c).alias(c + "_b") for c in (id_col, "x", "y", "width", "height")],
    )
    cand = a.join(b, [group_col, "kb", "gx", "gy"]).filter(F.col(id_col + "_a") < F.col(id_col + "_b"))
    delta = F.lit(eps) * (
        F.least(F.col("width_a"), F.col("width_b")) + F.least(F.col("height_a"), F.col("height_b"))
    ).cast("double") * 0.5
    similar = (
        (F.abs(F.col("x_a") - F.col("x_b")) <= delta)
        & (F.abs(F.col("y_a") - F.col("y_b")) <= delta)
        & (F.abs(F.col("x_a") + F.col("width_a") - F.col("x_b") - F.col("width_b")) <= delta)
        & (F.abs(F.col("y_a") + F.col("height_a") - F.col("y_b") - F.col("height_b")) <= delta)
    )
    return (
        cand.filter(similar)
        .select(group_col, F.col(id_col + "_a").alias("id_a"), F.col(id_col + "_b").alias("id_b"))
        .distinct()
    )


def iou_expr(prefix_a: str = "_a", prefix_b: str = "_b"):
    xa, ya, wa, ha = (F.col(c + prefix_a).cast("long") for c in ("x", "y", "width", "height"))
    xb, yb, wb, hb = (F.col(c + prefix_b).cast("long") for c in ("x", "y", "width", "height"))
    iw = F.greatest(F.lit(0), F.least(xa + wa, xb + wb) - F.greatest(xa, xb))
    ih = F.greatest(F.lit(0), F.least(ya + ha, yb + hb) - F.greatest(ya, yb))
    inter = iw * ih
    union = wa * ha + wb * hb - inter
    return inter.cast("double") / union.cast("double")


def overlapping_box_pairs(boxes: DataFrame, group_col: str, id_col: str, min_iou: float) -> DataFrame:
    """Pairs (id_a < id_b) in the same group with IoU >= min_iou, plus the IoU.

    IoU >= t forces widths and heights within a factor t of each other and
    offsets below (1 - t) times the larger side, which per-axis bands of ratio
    1/t bound. Two such boxes meet once: at the lower of their bands, in the
    cell of the second, which lies within reach of the first.
    """
    ratio = 1.0 / min_iou
    base = (
        boxes.select(group_col, id_col, "x", "y", "width", "height").distinct()
        .withColumn("bw", _band(F.col("width"), ratio))
        .withColumn("bh", _band(F.col("height"), ratio))
    )
    reach = _cell_sizes(ratio, 1.0 - min_iou, 2)
    rows = base.withColumn("kw", F.explode(F.array(F.col("bw"), F.col("bw") - 1))).withColumn(
        "kh", F.explode(F.array(F.col("bh"), F.col("bh") - 1))
    )
    axes = (("gx", "x", "kw"), ("gy", "y", "kh"))
    homes = probes = rows
    for cell, edge, band in axes:
        near = _cells_within(F.col(edge), F.col(edge), reach[F.col(band)])
        homes = homes.withColumn(cell, _cell(F.col(edge), reach[F.col(band)]))
        probes = probes.withColumn(cell, F.explode(near))
    key = [group_col, "kw", "kh", "gx", "gy"]
    own = (id_col, "x", "y", "width", "height", "bw", "bh")
    a = probes.select(*key, *[F.col(c).alias(c + "_a") for c in own])
    b = homes.select(*key, *[F.col(c).alias(c + "_b") for c in own])
    lower = (F.col("kw") == F.least("bw_a", "bw_b")) & (F.col("kh") == F.least("bh_a", "bh_b"))
    cand = a.join(b, key).filter((F.col(id_col + "_a") < F.col(id_col + "_b")) & lower)
    return cand.withColumn("iou", iou_expr()).filter(F.col("iou") >= F.lit(min_iou)).select(
        group_col, F.col(id_col + "_a").alias("id_a"), F.col(id_col + "_b").alias("id_b"), "iou"
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) for every node that has an edge.

    ``edges`` has long columns (u, v). Returns (node, label). Nodes without
    edges are singletons and do not appear.
    """
    e = edges.select(F.col("u").cast("long"), F.col("v").cast("long")).filter(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = _checkpoint(e)
    while True:
        # Large star: every neighbour larger than u links to the smallest of u's closed neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m"))
        m = m.select("u", F.least("u", "m").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(m, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
        large = large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter(
            F.col("u") != F.col("v")
        ).distinct()
        # Small star: u and its smaller neighbours all link to the smallest of them.
        down = large.select(F.col("v").alias("u"), F.col("u").alias("v"))  # v < u
        m2 = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            down.join(m2, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
            .unionByName(m2.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        small = _checkpoint(small)
        diff = small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count()
        e = small
        if diff == 0:
            break
    # Converged: every component is a star around its smallest node.
    labels = e.groupBy("v").agg(F.min("u").alias("label")).select(F.col("v").alias("node"), "label")
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("label")).distinct()
    return labels.unionByName(roots).groupBy("node").agg(F.min("label").alias("label"))


def _edges(box: str = "") -> dict:
    """The four edges of a box whose columns have this prefix."""
    x, y, width, height = (F.col(box + c).cast("long") for c in ("x", "y", "width", "height"))
    return {"x": x, "y": y, "x2": x + width, "y2": y + height}


def _clumps(boxes: DataFrame, keys: list, id_col: str, side) -> tuple[DataFrame, list]:
    """Boxes of one cell of ``side`` pixels in all four edges, as one row: bounds, and the first box as sample."""
    edges = _edges()
    cells = [F.floor(edges[e] / side).alias("c_" + e) for e in edges]
    box = F.struct(F.col(id_col).alias("id"), "x", "y", "width", "height")
    bounds = [f(c).alias(n + e) for e, c in edges.items() for f, n in ((F.min, "lo_"), (F.max, "hi_"))]
    sizes = [F.max(c).alias("hi_" + c) for c in ("width", "height")]
    return boxes.groupBy(*keys, *cells).agg(F.min(box).alias("box"), *bounds, *sizes), ["c_" + e for e in edges]


def _reach(a_width, b_width, a_height, b_height, eps: float):
    return F.lit(eps) * (F.least(a_width, b_width).cast("double") + F.least(a_height, b_height)) * 0.5


def _compare(pairs: DataFrame, eps: float) -> DataFrame:
    """Pairs of clumps ``a`` and ``b`` that may hold similar boxes; ``linked`` if their samples are similar."""
    a, b = F.col("a.box"), F.col("b.box")
    reach = _reach(a["width"], b["width"], a["height"], b["height"], eps)
    far = _reach(F.col("a.hi_width"), F.col("b.hi_width"), F.col("a.hi_height"), F.col("b.hi_height"), eps)
    linked, possible = F.lit(True), F.lit(True)
    edges_a, edges_b = _edges("a.box."), _edges("b.box.")
    for edge in edges_a:
        linked = linked & (F.abs(edges_a[edge] - edges_b[edge]) <= reach)
        gap = F.greatest(F.col("a.lo_" + edge) - F.col("b.hi_" + edge), F.col("b.lo_" + edge) - F.col("a.hi_" + edge))
        possible = possible & (gap <= far)
    return pairs.filter(possible).withColumn("linked", linked)


def _clump_links(boxes: DataFrame, clumps: DataFrame, group_col: str, id_col: str, eps: float) -> DataFrame:
    """Pairs (u, v) of clumps with at least one pair of similar boxes, one from each.

    Clumps meet in the grid of ``similar_box_pairs``. Where samples and bounds leave it open whether
    two clumps are linked, both are cut into halves along each edge and the parts are compared, until
    one pair of parts is linked or none can be. Parts of one box each settle every case.
    """
    cells = _cell_sizes(1.0 + 2.0 * eps, eps, 1)

    def placed(probing: bool) -> DataFrame:
        rows = clumps.select(group_col, F.struct("band", "box", *[c for c in clumps.columns if c[:3] in ("lo_", "hi_")]).alias("c"),
                             F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("kb"))
        for axis in ("x", "y"):
            low, high, reach = F.col("c.lo_" + axis), F.col("c.hi_" + axis), cells[F.col("kb")]
            met = _cells_within(low, high, reach) if probing else F.sequence(_cell(low, reach), _cell(high, reach))
            rows = rows.withColumn("g" + axis, F.explode(met))
        return rows

    keys = [group_col, "kb", "gx", "gy"]
    met = placed(True).withColumnRenamed("c", "a").join(placed(False).withColumnRenamed("c", "b"), keys)
    met = met.filter((F.col("a.box.id") < F.col("b.box.id")) & (F.col("kb") == F.least("a.band", "b.band")))
    pair = [F.col("a.box.id").alias("u"), F.col("b.box.id").alias("v")]
    tested = _compare(met, eps).select(*pair, "linked").distinct()
    members = boxes.select("clump", "side", id_col, "x", "y", "width", "height")
    links = None
    while True:
        tested = write_and_read(tested, "box-links")
        found = tested.filter("linked").select("u", "v").distinct()
        links = found if links is None else links.unionByName(found)
        # The parts to cut further, of pairs of clumps without a link so far.
        open_pairs = tested.join(found, ["u", "v"], "left_anti")
        if open_pairs.isEmpty():
            return links
        if "part_u" not in open_pairs.columns:
            open_pairs = open_pairs.withColumns({"part_u": F.col("u"), "part_v": F.col("v")})
        members = members.withColumn("side", F.greatest(F.lit(1), F.floor(F.col("side") / 2)))
        wanted = open_pairs.select(F.explode(F.array("part_u", "part_v")).alias("clump")).distinct()
        parts, cut = _clumps(members.join(wanted, "clump"), ["clump", "side"], id_col, F.col("side"))
        parts = write_and_read(parts, "box-clumps")
        row = F.struct("box", *[c for c in parts.columns if c[:3] in ("lo_", "hi_")])
        left = parts.select(F.col("clump").alias("part_u"), row.alias("a"))
        right = parts.select(F.col("clump").alias("part_v"), row.alias("b"))
        tested = _compare(open_pairs.select("u", "v", "part_u", "part_v").join(left, "part_u").join(right, "part_v"), eps)
        tested = tested.select("u", "v", F.col("a.box.id").alias("part_u"), F.col("b.box.id").alias("part_v"), "linked")
        members = _named(members, parts, ["clump", "side"], cut, id_col)


def _named(boxes: DataFrame, clumps: DataFrame, keys: list, cut: list, id_col: str) -> DataFrame:
    """Boxes with the id of their clump, which is its smallest box id, in ``clump``."""
    edges = _edges()
    cells = {c: F.floor(edges[c[2:]] / F.col("side")) for c in cut}
    names = clumps.select(*keys, *cut, F.col("box.id").alias("name"))
    return boxes.withColumns(cells).join(names, [*keys, *cut]).drop("clump", *cut).withColumnRenamed("name", "clump")


def cluster_boxes(nodes: DataFrame, group_col: str, id_col: str, eps: float) -> DataFrame:
    """Cluster label (smallest box id) of each box: the exact transitive closure of similarity in each group.

    Boxes so near each other that all of them are similar form one clump, and only clumps are compared.
    How many clumps meet is limited by geometry, so a spot with very many boxes costs little more than
    its boxes. Returns the input columns plus ``label``.
    """
    ratio = 1.0 + 2.0 * eps
    size = (F.col("width").cast("double") + F.col("height")) / 2.0
    # Two boxes of one cell differ by less than its side in each edge, and by less than twice that in size.
    least = F.pow(F.lit(ratio), F.col("band")) * 0.999
    sized = nodes.withColumn("band", _band(size, ratio)).withColumn(
        "side", F.greatest(F.lit(1), F.floor(least * eps / ratio)).cast("long")
    )
    keys = [group_col, "band", "side"]
    clumps, cut = _clumps(sized, keys, id_col, F.col("side"))
    clumps = write_and_read(clumps, "box-clumps")
    members = write_and_read(_named(sized, clumps, keys, cut, id_col), "clumped-boxes")
    labels = connected_components(_clump_links(members, clumps, group_col, id_col, eps))
    return members.join(labels.withColumnRenamed("node", "clump"), "clump", "left").select(
        *nodes.columns, F.coalesce("label", "clump").alias("label")
    )
