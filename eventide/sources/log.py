"""Read and append records of the message log.

A log record is ``key, value, timestamp, partition, offset`` with string key
and JSON text value.  The log can live in Kafka or in a folder of Parquet
or JSON files of that shape; batch and streaming reads give the same
columns, always with the declared schema (never inferred).  Kafka needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import RECORD_COLUMNS, RECORD_SCHEMA


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Batch read of a log folder or file with the declared record schema."""
    reader = spark.read.schema(RECORD_SCHEMA).format(fmt)
    return _typed(reader.options(**options).load(path))


def read_log_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    *,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
    **options,
) -> DataFrame:
    """Streaming read of a log folder: new files become new micro-batches.

    Files are taken oldest first (by modification time); give each file a
    consecutive offset range per partition so partitions arrive in order.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return _typed(reader.options(**options).load(path))


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    **options,
) -> DataFrame:
    """Read a Kafka topic from the earliest offset (a consumer without
    commits starts there), with key and value decoded as UTF-8 text."""
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )
    return _typed(df)


def spread_records(records: DataFrame) -> DataFrame:
    """Spread a log read with fewer splits than the cluster has cores.

    JSON decoding is the costliest per-row step and runs map-side, so a
    source with few splits (one large row group, few Kafka partitions)
    would decode on a handful of cores.  Such input is hash-partitioned on
    ``(partition, offset)``, which also puts copies of a record together.
    Wide inputs, the normal case at scale, are left untouched.  ``records``
    must be a plain file scan: for that, counting splits runs no job.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "partition", "offset")


def write_log(records: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Append records (batch) to a log folder in the record schema."""
    records.select(*RECORD_COLUMNS).write.mode(mode).format(fmt).save(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records' key and value to a Kafka topic (batch)."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
