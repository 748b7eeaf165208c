"""Windowed totals from topic to topic: messages in, closed totals and rejected records out.

A total is a message ``{"totalValue": ..}`` under its record key, with the window's bounds in headers.  A
rejected record keeps its key and value; headers tell the reason and where it stood in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.json_codec import decode_total, encode_total
from eventide.schemas import DEFAULT_WINDOW
from eventide.session import in_small_splits, new_work_folder
from eventide.sources import tables
from eventide.sources.topics import Topics, header, headers
from eventide.streaming.jobs import last_offsets, log_end_offsets, log_stream, run_to_end, start_stateful_batches
from eventide.streaming.state import rejected_rows, total_rows, window_outcomes

MESSAGE_TOPIC, RESULTS_TOPIC, REJECTS_TOPIC = "streaming.input", "streaming.results", "streaming.rejects"


def total_messages(totals: DataFrame) -> DataFrame:
    """Window totals as messages."""
    bounds = headers(window_start=F.unix_micros("window_start"), window_end=F.unix_micros("window_end"))
    return totals.select("key", encode_total(F.col("total_value")).alias("value"), bounds.alias("headers"))


def read_totals(messages: DataFrame) -> DataFrame:
    """The window totals that :func:`total_messages` encoded."""
    bounds = [F.timestamp_micros(header(c).cast("long")).alias(c) for c in ("window_start", "window_end")]
    return messages.select("key", *bounds, decode_total(F.col("value")).alias("total_value"))


def reject_messages(rejected: DataFrame) -> DataFrame:
    """Rejected records as messages."""
    place = {c: F.col(c) for c in ("reject_reason", "partition", "offset")}
    return rejected.select("key", "value", headers(**place, timestamp=F.unix_micros("timestamp")).alias("headers"))


def read_rejects(messages: DataFrame) -> DataFrame:
    """The rejected records that :func:`reject_messages` encoded."""
    return messages.select(
        "key",
        "value",
        F.timestamp_micros(header("timestamp").cast("long")).alias("timestamp"),
        header("partition").cast("int").alias("partition"),
        header("offset").cast("long").alias("offset"),
        header("reject_reason").alias("reject_reason"),
    )


def start_topic_totals(
    records: DataFrame,
    registry: DataFrame,
    topics: Topics,
    work_dir: str,
    *,
    results_topic: str = RESULTS_TOPIC,
    rejects_topic: str = REJECTS_TOPIC,
    window=DEFAULT_WINDOW,
    end_offsets: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each closed total and each rejected record of the stream ``records``.

    ``work_dir`` keeps the source's progress and the open windows; starting again with it goes on where
    the last run stopped.  A batch that was cut short is published again from the same records in the same order,
    so what is there twice is equal.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        topics.publish(total_messages(total_rows(batch, window)), results_topic)
        topics.publish(reject_messages(rejected_rows(batch)), rejects_topic)

    outcomes = window_outcomes(records, registry, window=window, end_offsets=last_offsets(end_offsets))
    return start_stateful_batches(outcomes, f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True})


@in_small_splits
def topic_totals_job(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    message_topic: str = MESSAGE_TOPIC,
    results_topic: str = RESULTS_TOPIC,
    rejects_topic: str = REJECTS_TOPIC,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the windowed totals from topic to topic over all messages available now; returns the results topic.

    ``servers`` is the Kafka broker's address.  Without one, the log table stands for the message topic, and
    the other topics are folders under ``work_dir``.  Give the same ``work_dir`` again to resume.
    """
    work = work_dir or new_work_folder(spark, "topic-totals")
    topics = Topics(spark, servers, f"{work}/topics")
    query = start_topic_totals(
        topics.read_log_stream(message_topic) if servers else log_stream(spark, tables_dir),
        tables.registry(spark, tables_dir),
        topics,
        work,
        results_topic=results_topic,
        rejects_topic=rejects_topic,
        end_offsets=topics.end_offsets(message_topic) if servers else log_end_offsets(spark, tables_dir),
    )
    run_to_end(query)
    return read_totals(topics.read(results_topic))
