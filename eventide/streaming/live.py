"""Producers and the analyzer side by side: one stream publishes messages, another reads the growing log."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.publishing import synthetic_records
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.files import path_exists
from eventide.sources.log import read_log_stream
from eventide.sources.synthetic import DEFAULT_PRODUCERS, DEFAULT_SEED, DEFAULT_START, generate_message_stream
from eventide.streaming.jobs import read_results, start_windowed_totals

NON_STOP = {"processingTime": "0 seconds"}
PUBLISHING_BATCHES = 4
POLL_SECONDS = 0.2


def start_publishing(messages: DataFrame, log_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Key, encode and append generated messages to a log folder as they come, each exactly once."""
    writer = synthetic_records(messages).writeStream.format("parquet").option("path", log_dir)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or NON_STOP)).start()


def _check(*queries: StreamingQuery) -> None:
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def generated(query: StreamingQuery) -> int:
    """How many ids a generating stream has published so far."""
    progress = query.lastProgress
    end = json.loads(progress.sources[0].json)["endOffset"] if progress else None
    return end["offset"] if end else 0


def run_live_demo(
    spark: SparkSession,
    registry: DataFrame,
    n: int,
    work_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    producers: int = DEFAULT_PRODUCERS,
    start=DEFAULT_START,
    rows_per_batch: int | None = None,
) -> None:
    """Publish ``n`` messages to ``work_dir/log`` while the analyzer reads that log, until both are done.

    The analyzer writes closed totals to ``results`` and ``KEY = TOTAL`` lines to ``lines``.  Both streams keep their
    progress under ``work_dir``: calling this again after a stop goes on where they were.
    """
    per_batch = rows_per_batch or max(1, -(-n // PUBLISHING_BATCHES))
    messages = generate_message_stream(spark, registry, n, per_batch, seed=seed, producers=producers, start=start)
    log_dir = f"{work_dir}/log"
    publisher = start_publishing(messages, log_dir, f"{work_dir}/publisher")
    while not path_exists(spark, log_dir):
        _check(publisher)
        time.sleep(POLL_SECONDS)
    log = read_log_stream(spark, log_dir)
    analyzer = start_windowed_totals(log, registry, work_dir, lines=True, in_order=True, trigger=NON_STOP)
    while generated(publisher) < n:
        _check(publisher, analyzer)
        time.sleep(POLL_SECONDS)
    publisher.stop()
    analyzer.processAllAvailable()
    analyzer.stop()
    _check(publisher, analyzer)


def live_demo_job(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Closed totals of generated traffic, analyzed while it is being published.  Without ``n``, there are as
    many messages as the log table has records."""
    if n is None:
        n = tables.log_records(spark, tables_dir).select("partition", "offset").distinct().count()
    work = new_work_folder(spark, "live-demo")
    run_live_demo(spark, tables.registry(spark, tables_dir), n, work, seed=seed)
    return read_results(spark, work).withColumn("total_value", F.col("total_value").cast("float"))
