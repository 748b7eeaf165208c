"""Streaming jobs.

The quarantine stream drops copies by their offsets and writes through the
exactly-once file sink.
Exact totals (per-record lateness, closing across partitions) are held in Spark's
streaming state (see :mod:`eventide.streaming.state`); each micro-batch's outcomes
are written under its number, so a batch replayed after a restart repeats no row.
The insert-once landing runs each micro-batch through its batch engine.

:func:`micro_batch_lateness_totals` instead uses Spark's native event-time
watermark and append-mode window aggregation: lateness is judged per
micro-batch, not per record, trading exactness for the engine's built-in
state handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_ms
from eventide.operators.validate import accepted_messages, classify_records
from eventide.plans.landing import TypedMessageLanding
from eventide.plans.publishing import outbox_outcomes, published_records
from eventide.schemas import DEFAULT_WINDOW, OUTBOX_SCHEMA, REJECTED_SCHEMA, WINDOW_TOTAL_COLUMNS, WINDOW_TOTAL_SCHEMA
from eventide.session import in_small_splits, new_work_folder
from eventide.sources import results as R
from eventide.sources import tables
from eventide.sources.files import path_exists, write_once
from eventide.sources.log import read_log_stream
from eventide.streaming.state import held_totals, rejected_rows, state_settings, total_rows, window_outcomes
from eventide.streaming.state_kernel import OPEN


def start_batches(stream: DataFrame, checkpoint: str, handler, trigger: dict) -> StreamingQuery:
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler).trigger(**trigger).start()


# ---------------------------------------------------------------- totals
def start_windowed_totals(
    records: DataFrame,
    registry: DataFrame,
    work_dir: str,
    *,
    window=DEFAULT_WINDOW,
    end_offsets: DataFrame | None = None,
    lines: bool = False,
    upsert: bool = False,
    in_order: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream exact windowed totals.

    Under ``work_dir``: ``checkpoint/`` (source progress, stream times and open windows),
    ``results/run=<batch>`` (closed totals, each once), ``quarantine/run=<batch>`` (rejected records), and with
    ``lines`` also ``lines/run=<batch>`` (``KEY = TOTAL`` text), with ``upsert`` also ``upsert/run=<batch>`` (current
    totals, see :func:`read_upsert_table`).

    ``end_offsets(partition, end_offset)`` are the log's partitions as the stream starts: nothing closes while one of
    them without accepted records has not been read to its end, which makes results the same however the log is
    split into micro-batches.  Without it the partitions seen so far count.  ``in_order`` adds 32-bit floats in
    (partition, offset) order, bit for bit, instead of doubles in any order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = total_rows(batch, window)
        R.write_table_once(closed, f"{work_dir}/results/run={batch_id}", ["key", "window_start"])
        R.write_table_once(rejected_rows(batch), f"{work_dir}/quarantine/run={batch_id}", ["partition", "offset"])
        if lines:
            R.write_lines_once(closed, f"{work_dir}/lines/run={batch_id}")
        if upsert:
            current = closed.withColumn("is_closed", F.lit(True))
            current = current.unionByName(total_rows(batch, window, OPEN).withColumn("is_closed", F.lit(False)))
            path = f"{work_dir}/upsert/run={batch_id}"
            write_once(current, path, lambda w: w.partitionBy("is_closed").parquet(path), ["key", "window_start"])

    rules = {"window": window, "end_offsets": last_offsets(end_offsets), "show_open": upsert, "in_order": in_order}
    outcomes = window_outcomes(records, registry, **rules)
    return start_stateful_batches(outcomes, f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True})


def last_offsets(end_offsets: DataFrame | None) -> dict[int, int]:
    """The last offset of each log partition; one entry per partition."""
    return dict(end_offsets.select("partition", "end_offset").collect()) if end_offsets is not None else {}


def start_stateful_batches(stream: DataFrame, checkpoint: str, handler, trigger: dict) -> StreamingQuery:
    """Hand each micro-batch of a stream with keyed state to ``handler``, which may read it several times."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        handler(batch, batch_id)
        batch.unpersist()

    with state_settings(stream.sparkSession):
        return start_batches(stream, checkpoint, handle, trigger)


def read_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """The closed totals written so far under a streaming job's ``work_dir``."""
    path = f"{work_dir}/results"
    if not path_exists(spark, path):
        return spark.createDataFrame([], WINDOW_TOTAL_SCHEMA)
    return spark.read.schema(WINDOW_TOTAL_SCHEMA).parquet(path).select(*WINDOW_TOTAL_COLUMNS)


def read_upsert_table(spark: SparkSession, path: str) -> DataFrame:
    """The current total of every key and window.

    A closed total is stored once, with the micro-batch that closed it.  Open ones are stored whole with every
    micro-batch, and only the latest count, so a read skips all older ones.
    """
    schema = T.StructType(WINDOW_TOTAL_SCHEMA.fields + [T.StructField("is_closed", T.BooleanType()), T.StructField("run", T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    latest = stored.agg(F.max("run")).first()[0]
    return stored.where(F.col("is_closed") | (F.col("run") == F.lit(latest))).drop("run")


def log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table as a stream, spread over the cores for decoding if the table has few splits."""
    records = read_log_stream(spark, tables.stream_path(tables_dir, tables.LOG_TABLE))
    cores = spark.sparkContext.defaultParallelism
    if tables.log_records(spark, tables_dir).rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "partition", "offset")


def log_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last offset of each log partition as the table stands now."""
    return tables.log_records(spark, tables_dir).groupBy("partition").agg(F.max("offset").alias("end_offset"))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_table_totals(spark: SparkSession, tables_dir: str, work: str, **outputs) -> StreamingQuery:
    stream, types = log_stream(spark, tables_dir), tables.registry(spark, tables_dir)
    return start_windowed_totals(stream, types, work, end_offsets=log_end_offsets(spark, tables_dir), **outputs)


@in_small_splits
def streaming_windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log, emit each closed 5-second total once; returns the
    results folder after the available input has been processed."""
    work = new_work_folder(spark, "streaming-totals")
    q = _start_table_totals(spark, tables_dir, work)
    run_to_end(q)
    return read_results(spark, work)


@in_small_splits
def held_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals that a job over the whole log still holds for open windows, looked up in its saved state."""
    work = new_work_folder(spark, "held-totals")
    run_to_end(_start_table_totals(spark, tables_dir, work))
    return held_totals(spark, f"{work}/checkpoint")


@in_small_splits
def streaming_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log and write ``KEY = TOTAL`` lines as windows close."""
    work = new_work_folder(spark, "streaming-lines")
    q = _start_table_totals(spark, tables_dir, work, lines=True)
    run_to_end(q)
    path = f"{work}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line string")
    return spark.read.text(path).select(F.col("value").alias("line"))


@in_small_splits
def upsert_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a table of current totals per key and window, open ones
    included, updated as records stream in."""
    work = new_work_folder(spark, "upsert-totals")
    q = _start_table_totals(spark, tables_dir, work, upsert=True)
    run_to_end(q)
    return read_upsert_table(spark, f"{work}/upsert")


# ---------------------------------------------------------------- landing
def start_landing(records: DataFrame, registry: DataFrame, work_dir: str, trigger: dict | None = None):
    """Stream the log into a typed table and a quarantine table under
    ``work_dir/landing`` (see :class:`TypedMessageLanding`), each
    (partition, offset) once across batches and restarts."""
    landing = TypedMessageLanding(records.sparkSession, f"{work_dir}/landing")

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.run(batch, registry, run=batch_id)

    return start_batches(records, f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True})


# ---------------------------------------------------------------- quarantine
def start_quarantine(records: DataFrame, registry: DataFrame, work_dir: str, trigger: dict | None = None):
    """Stream rejected records with their reason into ``work_dir/quarantine``
    through the Parquet file sink, which commits each micro-batch exactly
    once.  A record that arrives again, in any order, is dropped by its offset."""
    rejected = classify_records(records, registry).where(F.col("reject_reason").isNotNull())
    rejected = rejected.select(*[f.name for f in REJECTED_SCHEMA.fields]).dropDuplicates(["partition", "offset"])
    writer = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .option("path", f"{work_dir}/quarantine")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@in_small_splits
def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rejected log records into a quarantine folder, each once."""
    work = new_work_folder(spark, "streaming-quarantine")
    run_to_end(start_quarantine(log_stream(spark, tables_dir), tables.registry(spark, tables_dir), work))
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{work}/quarantine")


# ---------------------------------------------------------------- outbox
def start_publish_outbox(outbox: DataFrame, registry: DataFrame, work_dir: str, trigger: dict | None = None):
    """Publish the outbox continuously: ``log/run=<batch>`` gets the accepted
    records, ``quarantine/run=<batch>`` the rejected messages, each once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcomes = outbox_outcomes(batch, registry).cache()
        log_dir = f"{work_dir}/log/run={batch_id}"
        q_dir = f"{work_dir}/quarantine/run={batch_id}"
        write_once(published_records(outcomes), log_dir, lambda w: w.parquet(log_dir), ["partition", "offset"])
        rejected = outcomes.where(F.col("reject_reason").isNotNull()).select("message_id", "reject_reason")
        write_once(rejected, q_dir, lambda w: w.parquet(q_dir), ["message_id"])
        outcomes.unpersist()

    return start_batches(outbox, f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True})


def read_published(spark: SparkSession, work_dir: str) -> DataFrame:
    """Outcome per outbox message from the published log and quarantine."""
    parts = []
    log_dir, q_dir = f"{work_dir}/log", f"{work_dir}/quarantine"
    if path_exists(spark, log_dir):
        log = spark.read.parquet(log_dir)
        parts.append(
            log.select(
                F.col("offset").alias("message_id"),
                "key",
                "value",
                "timestamp",
                F.lit(None).cast("string").alias("reject_reason"),
            )
        )
    if path_exists(spark, q_dir):
        q = spark.read.parquet(q_dir)
        parts.append(
            q.select(
                "message_id",
                F.lit(None).cast("string").alias("key"),
                F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("timestamp").alias("timestamp"),
                "reject_reason",
            )
        )
    if not parts:
        return spark.createDataFrame([], "message_id bigint, key string, value string, timestamp timestamp, reject_reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_publish_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the outbox as a stream and publish it once per message."""
    work = new_work_folder(spark, "streaming-outbox")
    stream = spark.readStream.schema(OUTBOX_SCHEMA).parquet(tables.stream_path(tables_dir, tables.OUTBOX_TABLE))
    run_to_end(start_publish_outbox(stream, tables.registry(spark, tables_dir), work))
    return read_published(spark, work)


# ---------------------------------------------------------------- native watermark
def micro_batch_window_totals(records: DataFrame, registry: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Windowed totals with Spark's own event-time watermark (zero delay).

    Spark drops a record when its window ended at or before the watermark
    of the *previous* micro-batch, and emits a window once the watermark
    passes its end.  With one record per batch this matches the per-record
    rule; with larger batches some records the exact rule drops are kept.
    """
    acc = accepted_messages(classify_records(records, registry))
    acc = acc.withWatermark("event_time", "0 seconds").dropDuplicatesWithinWatermark(["partition", "offset"])
    agg = acc.groupBy(F.window("event_time", _interval(window)).alias("w"), "key").agg(
        F.sum(F.col("business_value").cast("double")).alias("total_value")
    )
    return agg.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_value")


def _interval(window) -> str:
    return f"{duration_ms(window)} milliseconds"


@in_small_splits
def micro_batch_lateness_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Native-watermark windowed totals, appended to a Parquet folder by the
    file sink (exactly once through its checkpoint) and read back."""
    work = new_work_folder(spark, "micro-batch-totals")
    totals = micro_batch_window_totals(log_stream(spark, tables_dir), tables.registry(spark, tables_dir))
    q = (
        totals.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoint")
        .option("path", f"{work}/results")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/results")

