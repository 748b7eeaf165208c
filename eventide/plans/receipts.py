"""Publishing that is acknowledged: each message gets a receipt that says where its record is in the log.

A run's records are written to a folder of their own.  The log names it only when all its tasks have finished, so the
records appear together or not at all.  Readers use :func:`acknowledged_records`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.key_hash import key_partition
from eventide.operators.joins import broadcast_if_small
from eventide.operators.prefix import running_aggregate
from eventide.plans.publishing import outbox_outcomes
from eventide.schemas import RECORD_SCHEMA
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.files import path_exists
from eventide.sources.results import write_table_once

RECEIPT_COLUMNS = ["message_id", "key", "partition", "offset"]
ACKNOWLEDGED_DDL = "run string, folder string"
PARTITION_ROWS = 1_000_000


def placed_records(outcomes: DataFrame, partitions: int, ends: DataFrame) -> DataFrame:
    """Accepted outbox outcomes as log records with their ``message_id``.

    The key decides the partition.  There, offsets follow ``ends(partition, end_offset)``, or start from 0, and rise by one
    in the order of ``message_id``.  A type may hold any share of the outbox: its messages are counted in chunks.
    """
    accepted = outcomes.where(F.col("reject_reason").isNull())
    accepted = accepted.withColumn("partition", key_partition(F.col("key"), partitions)).withColumn("one", F.lit(1))
    narrow = accepted.select("message_id", "partition", "one")
    before = running_aggregate(narrow, ["partition"], "message_id", "one", "sum", "before", include_current=False)
    next_offset = F.coalesce(F.col("end_offset") + 1, F.lit(0))
    places = before.join(broadcast_if_small(ends, PARTITION_ROWS), "partition", "left")
    places = places.select("message_id", (next_offset + F.col("before")).cast("long").alias("offset"))
    return accepted.join(places, "message_id").select("message_id", *RECORD_SCHEMA.fieldNames())


def _acknowledged(spark: SparkSession, log_dir: str) -> dict[str, str]:
    """The folder of each finished run; one row per run."""
    path = f"{log_dir}/acknowledged"
    return dict(spark.read.schema(ACKNOWLEDGED_DDL).parquet(path).collect()) if path_exists(spark, path) else {}


def publish_with_receipts(outcomes: DataFrame, partitions: int, ends: DataFrame, log_dir: str, run: str) -> DataFrame:
    """Append the accepted messages to the log at ``log_dir`` as run ``run``; returns their receipts.

    A finished run is not written again, and its receipts stay the same.
    """
    spark = outcomes.sparkSession
    folder = _acknowledged(spark, log_dir).get(run)
    if folder is None:
        folder = f"{log_dir}/records/{uuid.uuid4().hex}"
        placed_records(outcomes, partitions, ends).write.parquet(folder)
        spark.createDataFrame([(run, folder)], ACKNOWLEDGED_DDL).write.mode("append").parquet(f"{log_dir}/acknowledged")
    return spark.read.parquet(folder).select(*RECEIPT_COLUMNS)


def acknowledged_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """The records of all finished runs."""
    folders = _acknowledged(spark, log_dir).values()
    return spark.read.schema(RECORD_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RECORD_SCHEMA)


def publish_with_receipts_job(
    spark: SparkSession, tables_dir: str, partitions: int | None = None, log_dir: str | None = None
) -> DataFrame:
    """Publish the outbox behind the log table's records; returns the receipts, written as a table too.

    ``partitions`` is the log's number of partitions, by default up to the largest in use.
    """
    ends = tables.log_records(spark, tables_dir).groupBy("partition").agg(F.max("offset").alias("end_offset"))
    if partitions is None:
        partitions = (ends.agg(F.max("partition")).first()[0] or 0) + 1
    log_dir = log_dir or new_work_folder(spark, "acknowledged-log")
    outcomes = outbox_outcomes(tables.outbox(spark, tables_dir), tables.registry(spark, tables_dir))
    receipts = publish_with_receipts(outcomes, partitions, ends, log_dir, "outbox")
    write_table_once(receipts, f"{log_dir}/receipts", ["message_id"])
    return spark.read.parquet(f"{log_dir}/receipts")
