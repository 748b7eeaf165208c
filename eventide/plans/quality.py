"""Data-quality reports on the message log: what was read, what was set
aside and why, and how keys relate to the type registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import hour_start
from eventide.operators.dedup import copies_of_earlier_records
from eventide.operators.joins import broadcast_if_small
from eventide.plans.replay import CLASSIFIED_RECORDS_SQL, LogSource, log_replay
from eventide.schemas import RECORD_COLUMNS
from eventide.sources import tables

REGISTRY_ROWS = 100_000

# Expected-result SQL (DuckDB, tables registered as views under their names).
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON ("partition", "offset") key, value, "timestamp", "partition", "offset"
FROM topic_records
"""

QUARANTINE_RECORDS_SQL = f"""
SELECT key, value, "timestamp", "partition", "offset", reject_reason
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NOT NULL
"""

ACCEPTED_MESSAGES_SQL = f"""
SELECT key, "timestamp" AS event_time, "partition", "offset", generator_name, message_type, business_value
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NULL
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reject_reason,
       CASE WHEN "timestamp" IS NOT NULL
            THEN make_timestamp(epoch_us("timestamp") - ((epoch_us("timestamp") % 3600000000) + 3600000000) % 3600000000)
       END AS hour_start,
       count(*) AS rejected_count
FROM ({QUARANTINE_RECORDS_SQL}) GROUP BY ALL
"""

KEY_TYPE_MISMATCHES_SQL = f"""
SELECT "partition", "offset", key, message_type
FROM ({ACCEPTED_MESSAGES_SQL}) WHERE message_type IS DISTINCT FROM key
"""

TYPE_REGISTRY_TOTALS_SQL = f"""
WITH totals AS (
  SELECT key, count(*) AS n, sum(business_value::DOUBLE) AS v FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY key
)
SELECT type_name, ordinal, coalesce(n, 0) AS record_count, coalesce(v, 0.0) AS total_value
FROM message_types LEFT JOIN totals ON totals.key = message_types.type_name
"""

UNREGISTERED_RECORD_KEYS_SQL = f"""
SELECT key, count(*) AS record_count, sum(business_value::DOUBLE) AS total_value
FROM ({ACCEPTED_MESSAGES_SQL})
WHERE key NOT IN (SELECT type_name FROM message_types)
GROUP BY key
"""

REDELIVERED_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT ON ("partition", "offset") * FROM topic_records),
ranked AS (
  SELECT "partition", "offset",
         min("offset") OVER copies AS first_offset,
         row_number() OVER (copies ORDER BY "offset") AS copy_number
  FROM recs
  WINDOW copies AS (PARTITION BY "partition", key, value, "timestamp")
)
SELECT "partition", "offset", first_offset, copy_number::INTEGER AS copy_number
FROM ranked WHERE copy_number > 1
"""


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); such rows are identical copies."""
    return records.select(*RECORD_COLUMNS).distinct()


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log from the earliest offset, each record once, unvalidated."""
    return distinct_records(tables.log_records(spark, tables_dir))


def quarantine_records(spark: SparkSession, log: LogSource) -> DataFrame:
    """Every record that fails decoding or validation, with its reason."""
    return log_replay(spark, log).rejected


def accepted_messages(spark: SparkSession, log: LogSource) -> DataFrame:
    """One flat typed row per accepted record."""
    return log_replay(spark, log).accepted


def reject_reason_counts_of(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy(
        "reject_reason", hour_start(F.col("timestamp")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("rejected_count"))


def reject_reason_counts(spark: SparkSession, log: LogSource) -> DataFrame:
    """Rejected records per reason and UTC hour of their record timestamp."""
    return reject_reason_counts_of(quarantine_records(spark, log))


def key_type_mismatches(spark: SparkSession, log: LogSource) -> DataFrame:
    """Accepted records whose key is not exactly their payload type."""
    acc = accepted_messages(spark, log)
    return acc.where(~F.col("key").eqNullSafe(F.col("message_type"))).select(
        "partition", "offset", "key", "message_type"
    )


def _key_totals(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.col("business_value").cast("double")).alias("total_value"),
    )


def type_registry_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered type: accepted record count and value total under the
    record key equal to its name; types without records give zeros."""
    reg = tables.registry(spark, tables_dir).select("type_name", "ordinal")
    totals = _key_totals(accepted_messages(spark, tables_dir))
    joined = reg.join(totals, reg["type_name"] == totals["key"], "left")
    return joined.select(
        "type_name",
        "ordinal",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value"),
    )


def unregistered_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of accepted records that are not registered type names."""
    names = tables.registry(spark, tables_dir).select(F.col("type_name").alias("key")).dropDuplicates()
    totals = _key_totals(accepted_messages(spark, tables_dir))
    return totals.join(broadcast_if_small(names, REGISTRY_ROWS), "key", "left_anti")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries: records repeating an earlier record's key, value and
    timestamp at a later offset of the same partition."""
    return copies_of_earlier_records(read_records(spark, tables_dir))
