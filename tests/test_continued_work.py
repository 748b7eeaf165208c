"""Work that goes on where earlier work ended: folder tables, split input, appends and reruns."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import publishing, windowed_totals
from eventide.plans.incremental import IncrementalWindowTotals
from eventide.plans.landing import NEW_TYPES, TypedMessageLanding, readmit_new_types_job, with_new_types
from eventide.plans.quality import accepted_messages, quarantine_records
from eventide.plans.replay import replay
from eventide.sources import tables
from eventide.sources.files import write_once
from eventide.sources.topics import Topics
from eventide.streaming import jobs
from eventide.streaming.topics import REJECTS_TOPIC, RESULTS_TOPIC, read_rejects, read_totals, topic_totals_job


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def close_totals(df):
    return sorted((r.key, r.window_start, round(r.total_value, 6)) for r in df.collect())


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The tables as folders of part files, as large tables are."""
    to = tmp_path_factory.mktemp("folders")
    for name in (tables.LOG_TABLE, tables.REGISTRY_TABLE, tables.OUTBOX_TABLE):
        spark.read.parquet(tables.table_path(sf001, name)).repartition(3).write.parquet(f"{to}/{name}.parquet")
    return str(to)


def test_streams_read_folder_tables(spark, sf001, folder_tables):
    want = close_totals(windowed_totals.windowed_totals_job(spark, sf001))
    assert close_totals(jobs.streaming_windowed_totals(spark, folder_tables)) == want
    assert rows(jobs.streaming_quarantine(spark, folder_tables)) == rows(quarantine_records(spark, sf001))
    outbox = jobs.streaming_publish_outbox(spark, folder_tables)
    assert rows(outbox) == rows(publishing.publish_outbox_job(spark, sf001))


def test_totals_do_not_depend_on_the_split(spark, sf001, tmp_path):
    """One log partition a run, one of them with rejected records only."""
    registry = tables.registry(spark, sf001)
    records = tables.log_records(spark, sf001)
    rejected = records.limit(3).withColumn("value", F.lit("")).withColumn("partition", F.lit(99))
    records = records.unionByName(rejected)
    ends = records.groupBy("partition").agg(F.max("offset").alias("end_offset"))
    engine = IncrementalWindowTotals(spark, str(tmp_path / "state"), str(tmp_path / "out"), end_offsets=ends)
    for r in ends.orderBy("partition").collect():
        engine.run(records.where(F.col("partition") == r.partition), registry)
    assert close_totals(engine.results()) == close_totals(windowed_totals.windowed_totals_job(spark, sf001))


def test_landing_takes_records_in_any_order(spark, sf001, tmp_path):
    registry, records = tables.registry(spark, sf001), tables.log_records(spark, sf001)
    upper = records.where(F.col("offset") % 1000 >= 500)
    landing = TypedMessageLanding(spark, str(tmp_path / "landing"))
    landing.run(upper, registry)
    landing.run(records, registry)
    want = windowed_totals.log_replay(spark, sf001).accepted
    assert rows(landing.typed().select(*want.columns)) == rows(want)
    rejected = quarantine_records(spark, sf001)
    assert rows(landing.quarantine().select(*rejected.columns)) == rows(rejected)


def test_publishing_appends_new_messages_only(spark, sf001, tmp_path):
    outcomes = publishing.outbox_outcomes(tables.outbox(spark, sf001), tables.registry(spark, sf001))
    log, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    for part in (outcomes.where("message_id % 3 = 0"), outcomes, outcomes):
        publishing.run_publish_outbox(part, log, quarantine)
    assert rows(spark.read.parquet(log)) == rows(publishing.published_records(outcomes))
    assert spark.read.parquet(quarantine).count() == outcomes.where("reject_reason is not null").count()


def test_published_totals_stay_single_after_a_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "totals")
    first = windowed_totals.publish_window_totals(spark, sf001, out).count()
    assert windowed_totals.publish_window_totals(spark, sf001, out).count() == first > 0


def test_rerun_after_a_stop_before_the_marker(spark, tmp_path):
    df = spark.range(5).selectExpr("id", "id * 0.5 AS value")
    path = tmp_path / "out"
    df.where("id < 3").write.parquet(str(path))
    (path / "_SUCCESS").unlink()
    assert write_once(df, str(path), lambda w: w.parquet(str(path)), ["id"])
    assert rows(spark.read.parquet(str(path))) == rows(df)


def test_a_container_as_type_is_an_unknown_type(spark, sf001):
    schema = "key string, value string, timestamp timestamp, partition int, offset bigint"
    values = ['{"messageData":{"messageType":%s,"businessValue":1}}' % t for t in ('{"a":1}', "[1]", "7")]
    log = spark.createDataFrame([("k", v, None, 0, i) for i, v in enumerate(values)], schema)
    log = log.withColumn("timestamp", F.lit("2026-04-06").cast("timestamp"))
    found = replay(log, tables.registry(spark, sf001)).rejected
    assert {r.reject_reason for r in found.collect()} == {"unknown_type"} and found.count() == 3


def test_grace_keeps_late_records_and_closes_later(spark, sf001):
    none = close_totals(windowed_totals.grace_period_totals(spark, sf001, "0 seconds"))
    assert none == close_totals(windowed_totals.windowed_totals_job(spark, sf001))
    late = replay(tables.log_records(spark, sf001), tables.registry(spark, sf001), grace="10 minutes").late
    assert late.count() < windowed_totals.log_replay(spark, sf001).late.count()


def test_reports_share_one_replay(spark, sf001):
    shared = windowed_totals.log_replay(spark, sf001).materialize()
    for report in (windowed_totals.hourly_final_totals, windowed_totals.grace_period_totals):
        assert close_totals(report(spark, shared)) == close_totals(report(spark, sf001))
    assert rows(quarantine_records(spark, shared)) == rows(quarantine_records(spark, sf001))
    assert "classified" in shared.with_rules(window="1 hour").landed.inputFiles()[0]


def test_new_types_move_records_out_of_the_quarantine(spark, sf01, tmp_path):
    target = str(tmp_path / "landing")
    moved = readmit_new_types_job(spark, sf01, target_dir=target)
    assert moved.count() > 0
    types = with_new_types(tables.registry(spark, sf01), NEW_TYPES)
    want = replay(tables.log_records(spark, sf01), types)
    landing = TypedMessageLanding(spark, target)
    assert rows(landing.typed()) == rows(want.accepted)
    assert rows(landing.quarantine()) == rows(want.rejected)
    before = accepted_messages(spark, sf01)
    assert rows(moved) == rows(want.accepted.join(before, ["partition", "offset"], "left_anti"))
    assert readmit_new_types_job(spark, sf01, target_dir=target).isEmpty()
    assert rows(landing.typed()) == rows(want.accepted)


def test_topics_hold_totals_and_rejects_once_after_a_restart(spark, sf001, tmp_path):
    work = str(tmp_path / "work")
    want = close_totals(windowed_totals.windowed_totals_job(spark, sf001))
    assert close_totals(topic_totals_job(spark, sf001, work_dir=work)) == want
    # As if the run had stopped before Spark noted the batch as done.
    for name in ("0", ".0.crc"):
        (tmp_path / "work/checkpoint/commits" / name).unlink()
    assert close_totals(topic_totals_job(spark, sf001, work_dir=work)) == want
    topics = Topics(spark, folder=f"{work}/topics")
    assert spark.read.parquet(f"{work}/topics/{RESULTS_TOPIC}").count() == 2 * read_totals(topics.read(RESULTS_TOPIC)).count()
    assert rows(read_rejects(topics.read(REJECTS_TOPIC))) == rows(quarantine_records(spark, sf001))
