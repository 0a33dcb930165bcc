"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the documents that the one before it kept and is written to Parquet, so a
lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm import decontaminate, pieces, quality_rules, secret_links, similar_sets
from vistaspark.llm.frames import read, write_and_read


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs, "v1")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of those that share four fifths of their runs of five words."""
    return similar_sets.keep_one_of_group(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.keep_clean(docs, read(spark, data_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, credentials masked and n_chars adapted."""
    return secret_links.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("quality_rules", keep_good),
    ("similar_documents", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_credentials),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), name)
    return docs
