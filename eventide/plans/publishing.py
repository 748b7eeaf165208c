"""The producing side: validate, key, encode and publish messages, and the
end-to-end totals a consumer of the published log would report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_codec import encode_envelope
from eventide.operators.validate import registered_type_names
from eventide.plans.replay import FIVE_SECONDS_US, replay, timed_records_sql
from eventide.schemas import DEFAULT_PRODUCERS, RECORD_COLUMNS
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.files import append_new
from eventide.sources.synthetic import DEFAULT_SEED, DEFAULT_START, generate_messages

PUBLISHED_PARTITION = 0
OUTCOME_COLUMNS = ["message_id", "key", "value", "timestamp", "reject_reason"]

# Expected-result SQL (DuckDB, tables registered as views under their names).
# Published outbox messages are valid envelopes of registered types, so the
# consumer accepts all of them except those without a usable timestamp.
PUBLISHED_OUTBOX_RECORDS_SQL = """
SELECT message_type AS key, created_at AS "timestamp", 0 AS "partition", message_id AS "offset",
       generator_name, message_type, business_value,
       CASE WHEN created_at IS NULL OR epoch_us(created_at) < 0 THEN 'bad_timestamp' END AS reject_reason
FROM outbox_messages
WHERE message_type IN (SELECT type_name FROM message_types)
  AND business_value IS NOT NULL AND NOT isnan(business_value) AND NOT isinf(business_value)
"""

OUTBOX_END_TO_END_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US, PUBLISHED_OUTBOX_RECORDS_SQL)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""

# Seed 42, three producers, start 2026-04-06 00:00 UTC, one message per log record.
GENERATED_MESSAGES_SQL = """
WITH types AS (
  SELECT row_number() OVER (ORDER BY ordinal, type_name) - 1 AS type_index, type_name FROM message_types
),
ids AS (SELECT range AS id FROM range((SELECT count(*) FROM topic_records))),
hashed AS (
  SELECT id,
    ('0x' || substr(md5('42:type:' || id), 1, 8))::BIGINT AS h_type,
    ('0x' || substr(md5('42:value:' || id), 1, 8))::BIGINT AS h_value,
    ('0x' || substr(md5('42:gap:' || id), 1, 8))::BIGINT AS h_gap
  FROM ids
)
SELECT id, 'Generator ' || (id % 3 + 1) AS generator_name, types.type_name AS message_type,
       ((h_value % 1000000)::FLOAT / 100000::FLOAT) AS business_value,
       make_timestamp(epoch_us(TIMESTAMPTZ '2026-04-06 00:00:00+00')
                      + ((id // 3) * 1500 + h_gap % 500) * 1000) AS event_time
FROM hashed JOIN types ON types.type_index = h_type % (SELECT count(*) FROM types)
"""

SYNTHETIC_RECORDS_SQL = f"""
SELECT message_type AS key, event_time AS "timestamp", 0 AS "partition", id AS "offset",
       generator_name, message_type, business_value, NULL AS reject_reason
FROM ({GENERATED_MESSAGES_SQL})
"""

SYNTHETIC_END_TO_END_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US, SYNTHETIC_RECORDS_SQL)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""


def encode_envelope_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outbox message as envelope JSON text, nulls written, unvalidated."""
    ob = tables.outbox(spark, tables_dir)
    return ob.select(
        "message_id",
        encode_envelope(F.col("generator_name"), F.col("message_type"), F.col("business_value")).alias("value"),
    )


def key_by_type(messages: DataFrame) -> DataFrame:
    """Set the record key to the message type's name, as the producer does."""
    return messages.withColumn("key", F.col("message_type"))


def outbox_outcomes(outbox: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per outbox message: a keyed, encoded record or a rejection.

    ``unknown_type``: type null or not exactly a registered name;
    ``bad_value``: value null, NaN or infinite.  Accepted messages are keyed
    by their type and stamped with ``created_at``.
    """
    names = registered_type_names(registry)
    df = outbox.join(names, outbox["message_type"] == names["_type_name"], "left")
    v = F.col("business_value")
    reason = F.when(F.col("_registered").isNull(), F.lit("unknown_type")).when(
        v.isNull() | F.isnan(v) | (v == F.lit(float("inf"))) | (v == F.lit(float("-inf"))), F.lit("bad_value")
    )
    df = key_by_type(df.withColumn("reject_reason", reason))
    ok = F.col("reject_reason").isNull()
    return df.select(
        "message_id",
        F.when(ok, F.col("key")).alias("key"),
        F.when(ok, encode_envelope(F.col("generator_name"), F.col("message_type"), v)).alias("value"),
        F.when(ok, F.col("created_at")).alias("timestamp"),
        "reject_reason",
    )


def published_records(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as log records: one partition, offsets in message_id
    order (the outbox id rises with insertion)."""
    return outcomes.where(F.col("reject_reason").isNull()).select(
        "key",
        "value",
        "timestamp",
        F.lit(PUBLISHED_PARTITION).cast("int").alias("partition"),
        F.col("message_id").alias("offset"),
    )


def run_publish_outbox(outcomes: DataFrame, log_dir: str, quarantine_dir: str) -> None:
    """Append accepted records to the log folder and rejected messages to the
    quarantine folder.  Messages that are there already are left out, so a
    grown outbox adds its new messages and a rerun adds nothing."""
    append_new(published_records(outcomes), log_dir, ["partition", "offset"])
    rejected = outcomes.where(F.col("reject_reason").isNotNull()).select("message_id", "reject_reason")
    append_new(rejected, quarantine_dir, ["message_id"])


def publish_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, key, encode and publish the outbox; returns each message's
    outcome after writing the log and quarantine folders."""
    outcomes = outbox_outcomes(tables.outbox(spark, tables_dir), tables.registry(spark, tables_dir))
    work = new_work_folder(spark, "publish-outbox")
    run_publish_outbox(outcomes, f"{work}/log", f"{work}/quarantine")
    return outcomes.select(*OUTCOME_COLUMNS)


def outbox_end_to_end_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outbox, then consume the published log: final closed
    5-second totals of the whole produce-and-consume flow."""
    reg = tables.registry(spark, tables_dir)
    records = published_records(outbox_outcomes(tables.outbox(spark, tables_dir), reg))
    return replay(records, reg).final_totals()


def synthetic_records(messages: DataFrame) -> DataFrame:
    """Generated messages keyed by type and encoded, one partition, offset = id."""
    return key_by_type(messages).select(
        "key",
        encode_envelope(F.col("generator_name"), F.col("message_type"), F.col("business_value")).alias("value"),
        F.col("event_time").alias("timestamp"),
        F.lit(PUBLISHED_PARTITION).cast("int").alias("partition"),
        F.col("id").alias("offset"),
    )


def _log_size(spark: SparkSession, tables_dir: str) -> int:
    return tables.log_records(spark, tables_dir).count()


def generate_messages_table(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start=DEFAULT_START,
) -> DataFrame:
    """Seeded synthetic messages over the registry's types.  Without ``n``,
    as many messages as the log holds records."""
    n = _log_size(spark, tables_dir) if n is None else n
    return generate_messages(
        spark, tables.registry(spark, tables_dir), n, seed=seed, producers=producers, start=start
    )


def generate_and_publish(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start=DEFAULT_START,
    log_dir: str | None = None,
) -> DataFrame:
    """Generate, key, encode and append synthetic records to a log folder,
    without those whose offsets it holds; returns the whole log read back."""
    msgs = generate_messages_table(spark, tables_dir, n, seed, producers, start)
    log_dir = log_dir or new_work_folder(spark, "synthetic-log")
    append_new(synthetic_records(msgs), log_dir, ["partition", "offset"])
    return spark.read.parquet(log_dir).select(*RECORD_COLUMNS)


def synthetic_end_to_end_totals(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start=DEFAULT_START,
) -> DataFrame:
    """Generate seeded traffic, publish it and compute the final closed
    5-second totals a consumer of that traffic would report."""
    records = synthetic_records(generate_messages_table(spark, tables_dir, n, seed, producers, start))
    return replay(records, tables.registry(spark, tables_dir)).final_totals()
