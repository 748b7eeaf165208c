"""Streams whose state lives in the query's checkpoint: results don't depend on how the log is cut, and a stopped
query goes on where it was."""

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import aggregates as A
from eventide.plans import windowed_totals as W
from eventide.plans.lateness import late_record_audit
from eventide.plans.publishing import generate_messages_table, synthetic_records
from eventide.plans.replay import LAND_NONE, replay
from eventide.sources import tables
from eventide.sources.log import read_log, read_log_stream
from eventide.streaming import corrections, jobs, live, monitor, resume, state, state_kernel


@pytest.fixture()
def feed(spark, sf001, tmp_path):
    """A growing log folder: ``feed.add(k)`` appends the next k of its pieces."""

    class Feed:
        def __init__(self, pieces):
            log = pq.read_table(f"{sf001}/topic_records.parquet").to_pandas().sort_values(["partition", "offset"])
            place = log.groupby("partition").cumcount() / log.groupby("partition")["offset"].transform("count")
            self.pieces = [rows for _, rows in log.groupby((place * pieces).astype(int))]
            self.folder, self.written = tmp_path / f"log-{pieces}", 0
            self.folder.mkdir()

        def add(self, count):
            for piece in self.pieces[self.written : self.written + count]:
                path = f"{self.folder}/{self.written:03d}.parquet"
                piece.to_parquet(path, index=False)
                os.utime(path, (1_700_000_000 + self.written,) * 2)
                self.written += 1

        def stream(self):
            return read_log_stream(spark, str(self.folder), max_files_per_trigger=1)

    return Feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lateness_is_judged_by_record_in_any_split(spark, sf001, feed, tmp_path):
    registry = tables.registry(spark, sf001)
    timed = W.log_replay(spark, sf001).timed
    for pieces in (1, 4):
        log, out = feed(pieces), str(tmp_path / f"timed-{pieces}")
        for count in (pieces // 2, pieces):
            log.add(count)
            with state.state_settings(spark):
                rows = state.stream_times(log.stream(), registry).writeStream.format("parquet").option("path", out)
                query = rows.option("checkpointLocation", f"{out}-checkpoint").trigger(availableNow=True).start()
            query.awaitTermination()
        assert _rows(spark.read.parquet(out).select(*timed.columns)) == _rows(timed)


def test_held_and_emitted_totals_share_no_window_and_cover_every_record(spark, sf001, feed, tmp_path):
    registry, work = tables.registry(spark, sf001), str(tmp_path / "work")
    log = feed(5)
    for count in (2, 3):
        log.add(count)
        jobs.start_windowed_totals(log.stream(), registry, work).awaitTermination()
        held, emitted = state.held_totals(spark, f"{work}/checkpoint"), jobs.read_results(spark, work)
        kept = replay(read_log(spark, str(log.folder)), registry, land=LAND_NONE).kept
        assert _rows(held.union(emitted).drop("total_value")) == _rows(A.window_totals(kept).drop("total_value"))
    want = {r[:3]: r[3] for r in map(tuple, W.open_window_totals(spark, sf001).collect())}
    assert {r[:3]: r[3] for r in map(tuple, held.collect())} == pytest.approx(want)
    assert emitted.count() == W.final_totals(spark, sf001).count()


@pytest.mark.parametrize("in_order", [False, True])
def test_totals_are_the_same_when_partitions_are_cut_into_chunks(spark, sf001, feed, tmp_path, monkeypatch, in_order):
    monkeypatch.setattr(state, "CHUNK_SIZE", 1 << 6)
    registry, work, log = tables.registry(spark, sf001), str(tmp_path / "work"), feed(2)
    log.add(2)
    # The second piece arrives again under a later name; its records are copies.
    log.pieces.append(log.pieces[1])
    log.add(1)
    jobs.start_windowed_totals(log.stream(), registry, work, in_order=in_order).awaitTermination()
    want = W.float32_window_totals(spark, sf001) if in_order else W.final_totals(spark, sf001)
    want = {tuple(r)[:3]: r[3] for r in want.collect()}
    found = jobs.read_results(spark, work).collect()
    assert len(found) == len(want)
    assert {tuple(r)[:3]: r[3] for r in found} == (want if in_order else pytest.approx(want))


@pytest.mark.parametrize("pieces", [1, 3])
def test_32_bit_totals_are_equal_to_the_bit(spark, sf001, feed, tmp_path, pieces):
    registry, work = tables.registry(spark, sf001), str(tmp_path / "work")
    log = feed(pieces)
    log.add(pieces)
    jobs.start_windowed_totals(log.stream(), registry, work, in_order=True).awaitTermination()
    assert _rows(jobs.read_results(spark, work)) == _rows(W.float32_window_totals(spark, sf001))


def test_live_totals_equal_those_of_the_whole_traffic(spark, sf001, tmp_path):
    registry, work = tables.registry(spark, sf001), str(tmp_path / "live")
    # The first call publishes a part only, as if both streams had been stopped.
    live.run_live_demo(spark, registry, 300, work, rows_per_batch=100)
    live.run_live_demo(spark, registry, 700, work, rows_per_batch=100)
    records = synthetic_records(generate_messages_table(spark, sf001, 700))
    assert _rows(spark.read.parquet(f"{work}/log")) == _rows(records)
    want = A.float32_fold_totals(replay(records, registry).closed_kept())
    found = jobs.read_results(spark, work)
    assert _rows(found) == _rows(want)
    lines = spark.read.text(f"{work}/lines").select(F.split("value", " = ")[0].alias("key"))
    assert _rows(lines) == _rows(want.select("key"))


def test_batch_reports_add_up_to_all_records(spark, sf001, feed, tmp_path):
    registry, work = tables.registry(spark, sf001), str(tmp_path / "report")
    log = feed(3)
    for count in (1, 2):
        log.add(count)
        monitor.start_batch_report(log.stream(), registry, work).awaitTermination()
    found = spark.read.schema(monitor.REPORT_DDL).parquet(f"{work}/report")
    assert {r.batch_id for r in found.collect()} == {0, 1, 2}
    rp = W.log_replay(spark, sf001)
    want = dict(rp.rejected.groupBy("reject_reason").count().collect()) | {"accepted": rp.accepted.count()}
    assert dict(found.groupBy("outcome").agg(F.sum("record_count")).collect()) == want
    assert _rows(spark.read.parquet(f"{work}/quarantine").select(*rp.rejected.columns)) == _rows(rp.rejected)


def test_a_resumed_group_publishes_what_it_had_not(spark, sf001, feed, tmp_path):
    registry, log = tables.registry(spark, sf001), feed(3)
    log.add(3)
    records = tables.log_records(spark, sf001)
    ends = records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    half = ends.select("partition", ((F.col("low") + F.col("high")) / 2).cast("long").alias("committed_offset"))
    everything = _rows(W.final_totals(spark, sf001).drop("total_value"))
    before = records.join(half, "partition").where("offset < committed_offset").drop("committed_offset")
    published = _rows(replay(before, registry, land=LAND_NONE).final_totals().drop("total_value"))

    def resumed(commits, name):
        rows = commits.select(F.lit("g").alias("group_id"), "partition", "committed_offset", F.current_timestamp().alias("committed_at"))
        work = str(tmp_path / name)
        resume.resume_totals(records, log.stream(), registry, rows, work, group_id="g")
        saved = spark.read.parquet(f"{work}/commits").select("partition", F.col("committed_offset") - 1)
        assert _rows(saved) == _rows(ends.select("partition", "high"))
        return _rows(jobs.read_results(spark, work).drop("total_value"))

    assert published and sorted(resumed(half, "half") + published, key=str) == everything
    assert resumed(half.where("partition > 0"), "one-never-committed") == everything


def test_corrections_count_late_records_in_any_split(spark, sf001, feed, tmp_path):
    registry = tables.registry(spark, sf001)
    rp = W.log_replay(spark, sf001)
    closing = rp.stream_times.partitions.agg(F.min("final_stream_time")).first()[0]
    kept = {(r.key, r.window_start): r.total_value for r in A.window_totals(rp.closed_kept()).collect()}
    hours = {}
    for r in late_record_audit(spark, sf001).collect():
        hour = r.stream_time.replace(minute=0, second=0, microsecond=0)
        if hour + dt.timedelta(hours=1) <= closing:
            own = hours.setdefault((r.key, r.window_end - dt.timedelta(seconds=5)), {})
            own.setdefault(hour, []).append(r.business_value)
    want = {(*k, 0): (None, 0, pytest.approx(v)) for k, v in kept.items()}
    for window, by_hour in hours.items():
        records, value = 0, kept.get(window, 0.0)
        for revision, hour in enumerate(sorted(by_hour), start=1):
            records, value = records + len(by_hour[hour]), value + sum(by_hour[hour])
            want[*window, revision] = (hour, records, pytest.approx(value))
    log, work = feed(3), str(tmp_path / "corrected")
    for count in (2, 1):
        log.add(count)
        corrections.start_corrected_totals(log.stream(), registry, work).awaitTermination()
    found = corrections.read_revisions(spark, work).collect()
    assert len(found) == len(want) > len(kept)
    assert {(r.key, r.window_start, r.revision): (r.late_hour, r.late_records, r.total_value) for r in found} == want


def test_copies_that_arrive_later_count_once_in_a_partition_read_side_by_side(spark, sf001, feed, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "SLOTS", 3)
    log, work = feed(2), str(tmp_path / "report")
    log.pieces.append(log.pieces[1])
    log.add(3)
    monitor.start_batch_report(log.stream(), tables.registry(spark, sf001), work).awaitTermination()
    found = spark.read.schema(monitor.REPORT_DDL).parquet(f"{work}/report")
    records = tables.log_records(spark, sf001).select("partition", "offset").distinct()
    assert found.agg(F.sum("record_count")).first()[0] == records.count()


def test_a_chunk_is_packed_in_few_bytes_a_record():
    count = 1 << 14
    offsets = np.arange(count)
    chunk = pa.table(
        {
            "partition": pa.array(np.zeros(count), pa.int32()),
            "offset": offsets,
            "key": ["TYPE1", "TYPE2"] * (count // 2),
            "timestamp_us": offsets * 1000,
            "business_value": pa.array(offsets % 7, pa.float32()),
            "reject_reason": pa.nulls(count, pa.string()),
            "value": pa.nulls(count, pa.string()),
            "share": pa.array(offsets % 2, pa.int32()),
        }
    )
    packed = state_kernel.chunk_packer(5_000_000, 2, False)(chunk)
    assert sum(len(records.as_py()) for records in packed["records"]) < 12 * count
    # The chunk arrives once more after its first half was read: only the other half counts.
    totals = state_kernel.WindowTotals(5_000_000, {}, False, False)
    for last, want in ((-1, offsets), (count // 2 - 1, offsets[count // 2 :])):
        added = [totals._judged(rows, last, state_kernel.NO_TIME, state_kernel.NO_TIME)[0] for rows in packed.to_pandas().itertuples()]
        assert sum(pc.sum(rows["total_value"]).as_py() for rows in added) == (want % 7).sum()


def test_a_log_is_read_in_several_splits_a_core(spark, sf001, tmp_path, monkeypatch):
    cores, splits = spark.sparkContext.defaultParallelism, []
    shutil.copy(f"{sf001}/message_types.parquet", tmp_path)
    log, folder = pq.read_table(f"{sf001}/topic_records.parquet"), tmp_path / "topic_records.parquet"
    folder.mkdir()
    for i in range(12 * cores):
        pq.write_table(log.slice(i, 1), folder / f"{i:04d}.parquet")

    def start(records, registry, work, **_):
        handler = lambda batch, _: splits.append(batch.rdd.getNumPartitions())
        return jobs.start_batches(records, f"{work}/checkpoint", handler, {"availableNow": True})

    monkeypatch.setattr(jobs, "start_windowed_totals", start)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    jobs.streaming_windowed_totals(spark, str(tmp_path))
    assert splits[0] >= 3 * cores
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
