"""Exact windowed totals of a log stream, held in Spark's own streaming state.

A micro-batch is cut into chunks of consecutive offsets.  Each chunk is put in offset order on its own, which gives every
record the stream time it met inside its chunk.  The totals of open windows are spread over a fixed number of shares.  A share
is told of every chunk of every log partition, so it knows the stream time at which a chunk starts, judges lateness record by
record however the log is cut into micro-batches, and closes its windows without waiting for the others.  Spark's
watermark can't do that: it follows the largest event time of all partitions, while a window closes by the smallest.

All state is in the query's checkpoint, in RocksDB.  No task holds a log partition: one works on a chunk or on a share.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import duration_ms, window_end
from eventide.operators.prefix import chunk_of
from eventide.operators.stream_time import mark_late
from eventide.operators.validate import classify_records
from eventide.schemas import DEFAULT_WINDOW, MESSAGE_COLUMNS
from eventide.session import session_settings
from eventide.streaming import state_kernel as K

SHARES = 32
CHUNK_SIZE = 1 << 16  # offsets that are put in order together
CHUNK_TASKS = 4  # for each core; chunks differ in size and fall unevenly on tasks
SLOTS = 64  # by which copies are looked for side by side in a log partition
TOTALS_OPERATOR = 0  # Spark numbers stateful steps from the sink up
PACKED = "share int, partition int, last_offset long, stream_us long, records binary, rejects binary"
OUTCOMES = (
    T.StructType()
    .add("kind", "string")
    .add("key", "string")
    .add("window_us", "long")
    .add("partition", "integer")
    .add("offset", "long")
    .add("value", "string")
    .add("timestamp_us", "long")
    .add("reject_reason", "string")
    .add("stream_us", "long")
    .add("total_value", "double")
)
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Packed chunks are long rows, so what a Python worker gets at once is measured in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def state_settings(spark: SparkSession) -> AbstractContextManager:
    """Settings for a query that is started inside: keyed state in RocksDB, and no more state tasks than cores.
    The query keeps them; the session gets its own back."""
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, 1))
    return session_settings(spark, STATE_CONF | {"spark.sql.shuffle.partitions": str(tasks)})


def _micros(name: str):
    return F.coalesce(F.unix_micros(name), F.lit(K.NO_TIME))


def _time(name: str):
    return F.when(F.col(name) != K.NO_TIME, F.timestamp_micros(name))


def _narrow(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Classified records with what totals and quarantine need of them: the value of an accepted one, the text of a rejected one."""
    is_rejected = F.col("reject_reason").isNotNull()
    return classify_records(records, registry).select(
        "partition",
        "offset",
        "key",
        _micros("timestamp").alias("timestamp_us"),
        F.when(is_rejected, F.lit(0.0)).otherwise(F.col("business_value")).cast("float").alias("business_value"),
        "reject_reason",
        F.when(is_rejected, F.col("value")).alias("value"),
    )


def classified_once(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record of a log stream once, with the text and reason of a rejected one."""
    rows = _narrow(records, registry).drop("business_value")
    rows = rows.withColumn("key", F.when(F.col("reject_reason").isNotNull(), F.col("key")))
    rows = rows.withColumn("slot", F.pmod("offset", F.lit(SLOTS)))
    return rows.groupBy("partition", "slot").transformWithStateInPandas(K.FirstSight(), rows.schema, "append", "none")


def stream_times(records: DataFrame, registry: DataFrame, window=DEFAULT_WINDOW, grace="0 seconds") -> DataFrame:
    """A log stream's accepted messages, each once, with ``window_start``, ``window_end``, ``prev_stream_time``,
    ``stream_time`` and ``is_late``: the streaming form of :attr:`Replay.timed`."""
    accepted = classify_records(records, registry)
    accepted = accepted.where(F.col("reject_reason").isNull()).select(*MESSAGE_COLUMNS, _micros("event_time").alias("event_us"))
    schema = T.StructType(list(accepted.schema.fields))
    schema = schema.add("prev_us", "long").add("stream_us", "long").add("is_last", "boolean")
    walked = accepted.groupBy("partition").transformWithStateInPandas(K.StreamTime(), schema, "append", "none")
    walked = walked.withColumns({"prev_stream_time": _time("prev_us"), "stream_time": _time("stream_us")})
    return mark_late(walked.select(*MESSAGE_COLUMNS, "prev_stream_time", "stream_time"), window, grace)


def window_outcomes(
    records: DataFrame,
    registry: DataFrame,
    *,
    window=DEFAULT_WINDOW,
    end_offsets: dict[int, int] | None = None,
    show_open: bool = False,
    show_late: bool = False,
    in_order: bool = False,
    shares: int = SHARES,
) -> DataFrame:
    """What becomes of a log stream: rejected records and the totals of windows as they close.

    ``kind`` tells ``rejected`` from ``closed``; see :func:`rejected_rows` and :func:`total_rows`.  With ``show_open`` each
    micro-batch also gives all ``open`` windows, and with ``show_late`` the ``late`` records.  ``in_order`` adds 32-bit floats in (partition, offset) order.
    ``end_offsets`` maps each log partition to its last offset as the query starts.  ``shares`` must stay the
    same for a checkpoint.
    """
    c, window_us = F.col, duration_ms(window) * 1000
    window_start = c("timestamp_us") - F.pmod("timestamp_us", F.lit(window_us))
    place = F.when(c("reject_reason").isNull(), F.xxhash64("key", window_start)).otherwise(F.xxhash64("partition", "offset"))
    rows = _narrow(records, registry).withColumn("share", F.pmod(place, F.lit(shares)).cast("int"))
    tasks = CHUNK_TASKS * records.sparkSession.sparkContext.defaultParallelism
    rows = rows.withColumn("chunk", chunk_of(c("offset"), CHUNK_SIZE)).repartition(tasks, "partition", "chunk")
    packed = rows.groupBy("partition", "chunk").applyInArrow(K.chunk_packer(window_us, shares, show_late), PACKED)
    totals = K.OrderedWindowTotals if in_order else K.WindowTotals
    processor = totals(window_us, end_offsets or {}, show_open, show_late)
    return packed.groupBy("share").transformWithStateInPandas(processor, OUTCOMES, "append", "none")


def total_rows(outcomes: DataFrame, window=DEFAULT_WINDOW, kind: str = K.CLOSED) -> DataFrame:
    """``key, window_start, window_end, total_value`` of closed (or open) windows."""
    return _totals(outcomes.where(F.col("kind") == kind), window)


def _totals(rows: DataFrame, window) -> DataFrame:
    start = F.timestamp_micros("window_us")
    return rows.select("key", start.alias("window_start"), window_end(start, window).alias("window_end"), "total_value")


def held_totals(spark: SparkSession, checkpoint: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Totals of the windows that a query holds open, read from its checkpoint.

    That is what it held after its last finished micro-batch.  Reading changes nothing, so the query can be
    resumed or go on meanwhile.
    """
    saved = spark.read.format("statestore").option("path", checkpoint).option("operatorId", TOTALS_OPERATOR)
    return _totals(saved.option("stateVarName", "windows").load().select("list_element.*"), window)


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Rejected records with their reason."""
    found = outcomes.where(F.col("reject_reason").isNotNull())
    return found.select("key", "value", _time("timestamp_us").alias("timestamp"), "partition", "offset", "reject_reason")


def late_rows(outcomes: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Late records, with the stream time that made them late."""
    start = F.timestamp_micros("window_us")
    return outcomes.where(F.col("kind") == K.LATE).select(
        "partition",
        "offset",
        "key",
        _time("timestamp_us").alias("event_time"),
        F.col("total_value").cast("float").alias("business_value"),
        start.alias("window_start"),
        window_end(start, window).alias("window_end"),
        _time("stream_us").alias("stream_time"),
    )


def closing_time(outcomes: DataFrame):
    """The time up to which windows are closed after a micro-batch, or null if it has not moved."""
    return outcomes.where(F.col("kind") == K.POSITION).agg(F.max(_time("stream_us"))).first()[0]


def read_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``partition, last_offset``: how far a query has read each log partition, from its checkpoint."""
    saved = spark.read.format("statestore").option("path", checkpoint).option("operatorId", TOTALS_OPERATOR)
    known = saved.option("stateVarName", "positions").load().select("list_element.*")
    return known.groupBy("partition").agg(F.max("last_offset").alias("last_offset"))
