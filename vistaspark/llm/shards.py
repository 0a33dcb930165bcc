"""Dealing documents into shards of near equal bytes, equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from vistaspark.llm.frames import read, texts, write_and_read
from vistaspark.llm.packing import pack_into

PARCELS_PER_SHARD = 64
OVERSIZE = 1.05
ROWS_PER_PIECE = 4096


def deal_into_shards(
    docs: DataFrame, n_shards: int, row_bytes: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A shard and a place in it for every document, shards being near equal in bytes.

    Rows with equal texts are a group, and a group stays in one shard. Groups above a 64th of a
    shard are packed one by one, of which there can be only 64 for each shard. Smaller ones are
    first put into 64 parcels for each shard by a hash of the text, and the parcels are packed
    like groups. So what reaches the driver is bounded by the number of shards. A group larger
    than 1.05 even shares of all bytes can't be kept whole in near equal shards: its rows are
    dealt over as many parts as it fills shares.

    Returns doc_id, size (UTF-8 bytes of the text plus ``row_bytes``), text_crc32, shard, and
    slot, which counts the rows of a shard from 0 by doc_id without gaps. A null text counts as
    empty. Repeated rows and null ids are rows like others. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = texts(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = write_and_read(rows, "shard-rows")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = max(1, -(-total // n_shards))
    n_parcels = n_shards * PARCELS_PER_SHARD

    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    large = {r[0]: r[1] for r in groups.where(F.col("size") > share // PARCELS_PER_SHARD).collect()}
    parcel = F.pmod(F.hash("text_hash"), F.lit(n_parcels))
    small = groups.where(F.col("size") <= share // PARCELS_PER_SHARD).groupBy(parcel.alias("parcel"))
    parcels = {r[0]: r[1] for r in small.agg(F.sum("size")).collect()}

    units = [(None, p, 0, 1, size) for p, size in parcels.items()]
    for key, size in large.items():
        parts = 1 if size <= OVERSIZE * share else -(-size // share)
        units += [(key, None, part, parts, size // parts) for part in range(parts)]
    shards = pack_into([u[-1] for u in units], n_shards)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(*unit[:4], shard) for unit, shard in zip(units, shards, strict=True)],
        "group long, parcel int, part int, parts int, shard int",
    )
    by_group = plan.where("group IS NOT NULL").groupBy(F.col("group").alias("text_hash")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("part", "shard"))), lambda x: x["shard"]).alias("of_group")
    )
    by_parcel = plan.where("parcel IS NOT NULL").select("parcel", F.col("shard").alias("of_parcel"))
    # Both sides have at most n_shards * (2 * PARCELS_PER_SHARD + 1) rows.
    placed = (
        rows.withColumn("parcel", parcel)
        .join(F.broadcast(by_group), "text_hash", "left")
        .join(F.broadcast(by_parcel), "parcel", "left")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.size("of_group")).cast("int")
    placed = placed.withColumn("shard", F.coalesce(F.get("of_group", part), F.col("of_parcel")))
    return _number(placed.select("doc_id", "size", "text_crc32", "shard"), spark)


def _number(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Adds slot: pieces of each shard are numbered side by side, then moved by the sizes of those before them."""
    rows = write_and_read(rows, "shards")
    n_pieces = max(1, rows.count() // ROWS_PER_PIECE)
    piece = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_pieces))
    rows = rows.withColumn("piece", piece)
    before = W.Window.partitionBy("shard").orderBy("piece").rowsBetween(W.Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(W.Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32"))
    numbered = rows.withColumn("row", within).join(offsets, ["shard", "piece"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    dealt = deal_into_shards(read(spark, data_dir, "documents"), 24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
