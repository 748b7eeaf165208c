"""Rerunning a batch job into the same folders adds no rows."""

from pathlib import Path

import numpy as np

from eventide.plans import publishing
from eventide.plans import windowed_totals as W
from eventide.plans.lateness import dispositions
from eventide.sources import tables


def test_windowed_totals_job_rerun(spark, sf001, scratch_dir):
    out_dir = f"{scratch_dir}/job"
    first = W.run_windowed_totals_job(W.log_replay(spark, sf001), out_dir)
    counts = {k: spark.read.format("text" if k == "lines" else "parquet").load(v).count() for k, v in first.items()}
    W.run_windowed_totals_job(W.log_replay(spark, sf001), out_dir)
    again = {k: spark.read.format("text" if k == "lines" else "parquet").load(v).count() for k, v in first.items()}
    assert counts == again
    assert counts["results"] == counts["lines"] == W.final_totals(spark, sf001).count()


def test_publish_outbox_rerun(spark, sf001, scratch_dir):
    outcomes = publishing.outbox_outcomes(tables.outbox(spark, sf001), tables.registry(spark, sf001))
    log_dir, q_dir = f"{scratch_dir}/log", f"{scratch_dir}/quarantine"
    publishing.run_publish_outbox(outcomes, log_dir, q_dir)
    publishing.run_publish_outbox(outcomes, log_dir, q_dir)
    log = spark.read.parquet(log_dir)
    quarantine = spark.read.parquet(q_dir)
    assert log.count() == log.select("offset").distinct().count()
    assert log.count() + quarantine.count() == tables.outbox(spark, sf001).count()


def test_a_stopped_run_is_finished_although_its_totals_differ_in_the_last_bit(spark, sf001, scratch_dir):
    wanted = W.final_totals(spark, sf001).toPandas()
    there = wanted.iloc[: len(wanted) // 2].copy()
    there["total_value"] = np.nextafter(there["total_value"], np.inf)
    there["window_start"] = there["window_start"].dt.tz_localize("UTC")
    there["window_end"] = there["window_end"].dt.tz_localize("UTC")
    results = Path(scratch_dir) / "job" / "results"
    results.mkdir(parents=True)
    there.to_parquet(results / "part-0.parquet", index=False, coerce_timestamps="us")
    out = W.run_windowed_totals_job(W.log_replay(spark, sf001), f"{scratch_dir}/job")
    keys = spark.read.parquet(out["results"]).select("key", "window_start")
    assert keys.count() == keys.distinct().count() == len(wanted)


def test_disposition_follows_the_grace_period(spark, sf001):
    rp = W.log_replay(spark, sf001).with_rules(grace="10 minutes")
    closed = dispositions(rp).where("disposition = 'closed'").count()
    assert closed == rp.closed_kept().count()
