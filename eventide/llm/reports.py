"""The operators applied to a folder of tables; each report is a function ``(spark, tables_dir)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    centroids,
    main_text,
    merkle,
    mixing,
    near_vectors,
    ngram_model,
    packing,
    quality,
    secret_scan,
    shards,
    simhash,
    url_rules,
)
from eventide.llm.texts import use_small_batches
from eventide.session import new_work_folder
from eventide.sources.tables import table_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(doc_id: Column, folds: int) -> Column:
    """Whether a document is in the fold that is never learned from; so are those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and where they stand."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))

    def spans(keep: Column) -> Column:
        return F.array_join(F.transform(keep, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "novel")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(spans(base), 256).alias("base_sha256"),
        spans(F.col("spans")).alias("spans"),
        count("novel"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicate_texts(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of them."""
    use_small_batches(spark)
    docs = _table(spark, tables_dir, "documents")
    return ngram_model.score_texts(docs.select("doc_id", "text", _fold(F.col("doc_id"), 10).alias("held_out")))


def quality_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> np.ndarray:
    """A classifier learned from the labelled documents outside the held-out fold."""
    labels = _table(spark, tables_dir, "labels").where(~_fold(F.col("doc_id"), 5))
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, 0 to 1, and whether it is good enough."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_weights(spark, docs, tables_dir))
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _fold(F.col("doc_id"), 5).alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near-duplicates: how many, their group, and whether the vector stands for it."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    return main_text.extract_pages(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster among 40, its distance from the centroid, and how tight the clusters are."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place there, with near equal bytes in every shard."""
    docs = _table(spark, tables_dir, "documents")
    placed = shards.shard_records(docs, new_work_folder(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest, path and roots in a Merkle tree, checked against rows of which a seventh are altered."""
    docs = _table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*columns[:3], F.try_add("n_chars", F.lit(1)), columns[4]]
    rows = docs.select(
        "doc_id",
        "lang",
        merkle.digest_row(*columns).alias("leaf"),
        F.when(altered, merkle.digest_row(*changed)).alias("altered"),
    )
    found = merkle.manifest(rows, "lang", "doc_id", "leaf", "altered")
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("path"))
    found = found.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
