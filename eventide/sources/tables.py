"""Side tables of the log: type registry, outbox and consumer commits.

A *tables folder* holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers apply the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import COMMITS_SCHEMA, OUTBOX_SCHEMA, REGISTRY_SCHEMA
from eventide.sources.log import read_log, spread_records

LOG_TABLE = "topic_records"
REGISTRY_TABLE = "message_types"
OUTBOX_TABLE = "outbox_messages"
COMMITS_TABLE = "committed_offsets"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, LOG_TABLE))


def records_to_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table, spread over the cores for decoding if it has few splits."""
    return spread_records(log_records(spark, tables_dir))


def stream_path(tables_dir: str, name: str) -> str:
    """A table as a pattern that streams can read: it matches one file and a folder of part files alike."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, REGISTRY_TABLE, REGISTRY_SCHEMA)


def outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, OUTBOX_TABLE, OUTBOX_SCHEMA)


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, COMMITS_TABLE, COMMITS_SCHEMA)

