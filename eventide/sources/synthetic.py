"""Seeded synthetic producer traffic.

Reproduces producer traffic at any size: N named producers
take turns, each message has a uniformly drawn type and a value in
[0, 10), and one producer's messages are about 1.5 s apart.  Every field is
a pure function of the row id and the seed, via ``h(tag)`` = the first
eight hex digits of ``md5("<seed>:<tag>:<id>")`` read as an integer, so
any partitioning of the work gives the same rows and no shuffle or running
sum is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import broadcast_if_small
from eventide.schemas import DEFAULT_PRODUCERS

DEFAULT_SEED = 42
DEFAULT_START = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
# A producer pauses 1000 to 1999 ms between messages.  A fixed 1500 ms step
# per turn plus 0-499 ms jitter keeps the mean and range without a running sum.
ROUND_MS = 1500
JITTER_MS = 500
VALUE_STEPS = 1_000_000
VALUE_SCALE = 100_000
REGISTRY_ROWS = 100_000


def seeded_hash(seed: int, tag: str, row_id: Column) -> Column:
    """``h(tag)``: first 8 hex digits of md5("<seed>:<tag>:<id>") as BIGINT."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def indexed_types(registry: DataFrame) -> DataFrame:
    """``type_index, message_type``: type names ordered by ordinal, 0-based.

    The registry is a small dimension table; it is ranked in one task.
    """
    w = Window.orderBy("ordinal", "type_name")
    ranked = registry.select(
        (F.row_number().over(w) - 1).alias("type_index"), F.col("type_name").alias("message_type")
    )
    return ranked


def generate_messages(
    spark: SparkSession,
    registry: DataFrame,
    n: int,
    *,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start: dt.datetime = DEFAULT_START,
) -> DataFrame:
    """``id, generator_name, message_type, business_value, event_time``.

    ``start`` is the first producer round; a naive datetime is read as UTC.
    """
    return _describe(spark.range(n), registry, seed, producers, start)


def generate_message_stream(
    spark: SparkSession,
    registry: DataFrame,
    n: int,
    rows_per_batch: int,
    *,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start: dt.datetime = DEFAULT_START,
) -> DataFrame:
    """The rows of :func:`generate_messages` as a stream, the next ``rows_per_batch`` in each micro-batch.

    After ``n`` messages further micro-batches are empty.  A restart goes on with the next id.
    """
    ids = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    return _describe(ids.select(F.col("value").alias("id")).where(F.col("id") < n), registry, seed, producers, start)


def _describe(ids: DataFrame, registry: DataFrame, seed: int, producers: int, start: dt.datetime) -> DataFrame:
    if producers <= 0:
        raise ValueError("producers must be positive")
    types = indexed_types(registry)
    n_types = F.lit(types.count()) if ids.isStreaming else types.agg(F.count(F.lit(1))).scalar()
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_us = int(start.timestamp() * 1_000_000)
    rid = F.col("id")
    ids = ids.select(
        rid,
        F.concat(F.lit("Generator "), (rid % producers + 1).cast("string")).alias("generator_name"),
        (seeded_hash(seed, "type", rid) % n_types).alias("type_index"),
        # Exact quotient as a decimal, then one rounding to the nearest float.
        ((seeded_hash(seed, "value", rid) % VALUE_STEPS).cast("decimal(12,0)") / F.lit(VALUE_SCALE))
        .cast("float")
        .alias("business_value"),
        F.timestamp_micros(
            F.lit(start_us)
            + (F.floor(rid / producers) * ROUND_MS + seeded_hash(seed, "gap", rid) % JITTER_MS) * 1000
        ).alias("event_time"),
    )
    out = ids.join(broadcast_if_small(types, REGISTRY_ROWS), "type_index", "left")
    return out.select("id", "generator_name", "message_type", "business_value", "event_time")
