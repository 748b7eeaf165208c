"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, tables_dir)``.  Its result is written as Parquet and read again as the
next stage's documents; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import mixing, packing, quality, reports, secret_scan, simhash
from eventide.llm.links import land
from eventide.llm.texts import use_small_batches
from eventide.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Null and empty texts score one half and stay."""
    use_small_batches(spark)
    scored = quality.with_quality(docs, reports.quality_weights(spark, docs, tables_dir), "_quality")
    return scored.where(F.col("_quality") >= reports.LEAST_QUALITY).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    use_small_batches(spark)
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    use_small_batches(spark)
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
