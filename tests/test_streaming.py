"""Streaming jobs under several micro-batch splits, with a restart from the
checkpoint part-way through."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import windowed_totals as W
from eventide.plans.incremental import IncrementalWindowTotals
from eventide.plans.landing import TypedMessageLanding
from eventide.plans.quality import quarantine_records
from eventide.sources import tables
from eventide.operators import aggregates as A
from eventide.plans.replay import LAND_NONE, replay
from eventide.sources.log import read_log, read_log_stream
from eventide.streaming import jobs


def _log_pieces(tables_dir, pieces):
    """The log cut into ``pieces`` slices, each the next run of every
    partition's offsets."""
    log = pq.read_table(f"{tables_dir}/topic_records.parquet").to_pandas()
    log = log.sort_values(["partition", "offset"])
    log["_rank"] = log.groupby("partition").cumcount() / log.groupby("partition")["offset"].transform("count")
    return [
        log[(log["_rank"] >= i / pieces) & (log["_rank"] < (i + 1) / pieces)].drop(columns="_rank")
        for i in range(pieces)
    ]


def _add_pieces(folder, pieces, first_index):
    """Write pieces as files with rising modification times."""
    for i, piece in enumerate(pieces, start=first_index):
        path = f"{folder}/piece-{i:03d}.parquet"
        piece.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder):
    return read_log_stream(spark, folder, max_files_per_trigger=1)


def _as_set(df):
    return {(r.key, r.window_start, round(r.total_value, 6)) for r in df.collect()}


@pytest.fixture(scope="module")
def expected(spark, sf001):
    return _as_set(W.final_totals(spark, sf001))


def test_stream_with_restart_equals_batch(spark, sf001, expected, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    pieces = _log_pieces(sf001, 5)
    registry = tables.registry(spark, sf001)
    work = str(tmp_path / "work")
    # The first run sees two pieces and stops; the rest arrives before a restart.
    _add_pieces(str(src), pieces[:2], 0)
    jobs.start_windowed_totals(_stream(spark, str(src)), registry, work, lines=True, upsert=True).awaitTermination()

    # After the stop, the upsert table holds the totals of the records seen so far.
    seen = read_log(spark, str(src))
    so_far = replay(seen, registry, land=LAND_NONE)
    closing = so_far.closing_time()
    want_now = (
        A.window_totals(so_far.kept)
        .withColumn("is_closed", F.col("window_end") <= closing)
        .collect()
    )
    now = {(r.key, r.window_start): (round(r.total_value, 6), r.is_closed) for r in jobs.read_upsert_table(spark, f"{work}/upsert").collect()}
    assert now == {(r.key, r.window_start): (round(r.total_value, 6), r.is_closed) for r in want_now}

    _add_pieces(str(src), pieces[2:], 2)
    time.sleep(0.1)
    jobs.start_windowed_totals(_stream(spark, str(src)), registry, work, lines=True, upsert=True).awaitTermination()

    results = IncrementalWindowTotals(spark, f"{work}/state", f"{work}/results").results()
    assert results.count() == results.select("key", "window_start").distinct().count()
    assert _as_set(results) == expected

    lines = sorted(
        (line.rsplit(" = ", 1)[0], float(line.rsplit(" = ", 1)[1]))
        for line in (r.value for r in spark.read.text(f"{work}/lines").collect())
    )
    assert lines == sorted((r.key, r.total_value) for r in results.collect())

    upsert = jobs.read_upsert_table(spark, f"{work}/upsert")
    closed = upsert.where(F.col("is_closed"))
    assert _as_set(closed.select("key", "window_start", "total_value")) == expected

    quarantine = spark.read.schema(
        "key string, value string, timestamp timestamp, partition int, offset bigint, reject_reason string"
    ).parquet(f"{work}/quarantine")
    assert quarantine.count() == quarantine_records(spark, sf001).count()


def test_single_batch_stream_equals_batch(spark, sf001, expected):
    assert _as_set(jobs.streaming_windowed_totals(spark, sf001)) == expected


def test_incremental_runs_and_rerun(spark, sf001, expected, tmp_path):
    records = tables.log_records(spark, sf001)
    registry = tables.registry(spark, sf001)
    engine = IncrementalWindowTotals(spark, str(tmp_path / "state"), str(tmp_path / "out"))
    cuts = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    r = records.join(cuts, "partition")
    for k in (1, 2, 4):
        engine.run(r.where(F.col("offset") <= F.col("lo") + (F.col("hi") - F.col("lo")) * k / 4).drop("lo", "hi"), registry)
    # Repeating the last run number on the full log changes nothing.
    again = engine.run(records, registry, run=2)
    assert again.skipped
    engine.run(records, registry)  # nothing new left
    out = engine.results()
    assert out.count() == out.select("key", "window_start").distinct().count()
    assert _as_set(out) == expected


def test_landing_inserts_each_record_once(spark, sf001, tmp_path):
    records = tables.log_records(spark, sf001)
    registry = tables.registry(spark, sf001)
    landing = TypedMessageLanding(spark, str(tmp_path / "landing"))
    early = records.where(F.col("offset") < 1000100)
    landing.run(records.where(F.col("offset") < 1000300), registry)
    landing.run(records, registry)
    landing.run(records.unionByName(early), registry)
    typed = landing.typed()
    assert typed.count() == typed.select("partition", "offset").distinct().count()
    assert typed.count() == W.log_replay(spark, sf001).accepted.count()
    assert landing.quarantine().count() == quarantine_records(spark, sf001).count()


def test_publish_outbox_stream_once_per_message(spark, sf001, tmp_path):
    out = jobs.streaming_publish_outbox(spark, sf001)
    assert out.count() == tables.outbox(spark, sf001).count()
    assert out.select("message_id").distinct().count() == out.count()


def test_micro_batch_watermark_totals_run(spark, sf001):
    df = jobs.micro_batch_lateness_totals(spark, sf001)
    assert set(df.columns) == {"key", "window_start", "window_end", "total_value"}
    assert df.count() > 0


def test_quarantine_stream_passes_each_record_once_across_batches(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    pieces = _log_pieces(sf001, 4)
    # Repeat the second piece as a later file: its records arrive again.
    _add_pieces(str(src), pieces[:2], 0)
    registry = tables.registry(spark, sf001)
    work = str(tmp_path / "work")
    jobs.start_quarantine(_stream(spark, str(src)), registry, work).awaitTermination()
    _add_pieces(str(src), [pieces[1], pieces[2], pieces[3]], 2)
    time.sleep(0.1)
    jobs.start_quarantine(_stream(spark, str(src)), registry, work).awaitTermination()
    got = spark.read.parquet(f"{work}/quarantine")
    want = quarantine_records(spark, sf001)
    assert got.count() == got.select("partition", "offset").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
