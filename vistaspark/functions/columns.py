"""Spark column expressions: they stay JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOX_FIELDS = ("x", "y", "width", "height")
BOX = T.StructType([T.StructField(n, T.IntegerType()) for n in BOX_FIELDS])
BOXES = T.ArrayType(BOX)

IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

FRAMES_ROOT = "/mnt/frames/"
INGEST_ROOT = "/ingest/images/"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_image(image="image") -> Column:
    """True when mode and channel count agree (0/1, 16/3, 24/4), both sides are
    positive and data holds exactly height * width * nChannels bytes."""
    i = col(image)
    mode_ok = (
        ((i["mode"] == 0) & (i["nChannels"] == 1))
        | ((i["mode"] == 16) & (i["nChannels"] == 3))
        | ((i["mode"] == 24) & (i["nChannels"] == 4))
    )
    size_ok = (i["height"] > 0) & (i["width"] > 0)
    length_ok = F.octet_length(i["data"]).cast("long") == (
        i["height"].cast("long") * i["width"].cast("long") * i["nChannels"].cast("long")
    )
    return F.coalesce(mode_ok & size_ok & length_ok, F.lit(False))


def invalid_reason(image="image") -> Column:
    """First failing check of ``valid_image``, or null for a valid image."""
    i = col(image)
    mode_ok = (
        ((i["mode"] == 0) & (i["nChannels"] == 1))
        | ((i["mode"] == 16) & (i["nChannels"] == 3))
        | ((i["mode"] == 24) & (i["nChannels"] == 4))
    )
    expected = i["height"].cast("long") * i["width"].cast("long") * i["nChannels"].cast("long")
    return (
        F.when(i["mode"] == -1, F.lit("undecodable"))
        .when(~F.coalesce(mode_ok, F.lit(False)), F.lit("bad_mode"))
        .when(~F.coalesce((i["height"] > 0) & (i["width"] > 0), F.lit(False)), F.lit("bad_size"))
        .when(~F.coalesce(F.octet_length(i["data"]).cast("long") == expected, F.lit(False)), F.lit("bad_length"))
    )


def path_segment_after(path, root: str, index: int = 0) -> Column:
    """The ``index``-th '/'-separated segment that follows ``root`` in a path."""
    rest = F.substring_index(col(path), root, -1)
    seg = F.get(F.split(rest, "/"), F.lit(index))
    return F.when(F.instr(col(path), root) > 0, seg)


def frame_camera(origin="origin") -> Column:
    return path_segment_after(origin, FRAMES_ROOT, 0)


def frame_day(origin="origin") -> Column:
    return path_segment_after(origin, FRAMES_ROOT, 1)


def ingest_camera(path="path") -> Column:
    return path_segment_after(path, INGEST_ROOT, 0)


def ingest_day(path="path") -> Column:
    return path_segment_after(path, INGEST_ROOT, 1)


def base_name(path) -> Column:
    return F.substring_index(col(path), "/", -1)


def is_hidden_name(path) -> Column:
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def extension(path) -> Column:
    """Lower-cased text after the last '.' of the base name; null without a dot."""
    name = base_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def png_target_name(name) -> Column:
    """The name itself when it ends in .png or .bmp (any case), else name + '.png'."""
    n = col(name)
    low = F.lower(n)
    return F.when(low.endswith(".png") | low.endswith(".bmp"), n).otherwise(F.concat(n, F.lit(".png")))


def decoded_origin_name(origin) -> Column:
    """Last path segment of a URI, percent-decoded as UTF-8 with '+' kept as '+'."""
    raw = F.substring_index(col(origin), "/", -1)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def join_path(folder: str, name) -> Column:
    """``folder`` and ``name`` joined by exactly one '/'."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), col(name))


def latest_key(*cols) -> Column:
    """Struct ordering used to pick the newest report: compare with max()."""
    return F.struct(*[col(c) for c in cols])


def seconds_between(later, earlier) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return micros.cast("double") / F.lit(1_000_000.0)


def null_safe_eq(a, b) -> Column:
    return col(a).eqNullSafe(col(b))
