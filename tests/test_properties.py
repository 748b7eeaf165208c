"""Invariants of a replay: every record has exactly one outcome, and the
order-free totals do not depend on how the input is partitioned."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import aggregates as A
from eventide.plans import lateness
from eventide.plans.replay import LAND_NONE, replay
from eventide.sources import tables


@pytest.fixture(scope="module")
def log(spark, sf001):
    return tables.log_records(spark, sf001), tables.registry(spark, sf001)


def test_every_record_has_one_disposition(spark, sf001, log):
    records, _ = log
    d = lateness.record_disposition(spark, sf001)
    distinct = records.select("partition", "offset").distinct().count()
    assert d.count() == distinct
    assert d.select("partition", "offset").distinct().count() == distinct
    assert {r.disposition for r in d.select("disposition").distinct().collect()} <= set(lateness.DISPOSITIONS)


def test_closed_and_open_windows_cover_kept_records_once(log):
    records, registry = log
    rp = replay(records, registry, land=LAND_NONE)
    closed = {(r.key, r.window_start) for r in rp.final_totals().collect()}
    opened = {(r.key, r.window_start) for r in rp.open_totals().collect()}
    kept = {(r.key, r.window_start) for r in rp.kept.select("key", "window_start").distinct().collect()}
    assert not closed & opened
    assert closed | opened == kept


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_exact_totals_do_not_depend_on_partitioning(log, parts):
    records, registry = log
    base = replay(records, registry, land=LAND_NONE)
    shuffled = replay(records.repartition(parts, F.rand(seed=parts)), registry, land=LAND_NONE, chunk_size=64)
    dec = {(r.key, r.window_start): r.total_value for r in A.decimal_totals(base.closed_kept()).collect()}
    dec2 = {(r.key, r.window_start): r.total_value for r in A.decimal_totals(shuffled.closed_kept()).collect()}
    assert dec == dec2
    f32 = {(r.key, r.window_start): np.float32(r.total_value) for r in A.float32_fold_totals(base.closed_kept()).collect()}
    f32b = {
        (r.key, r.window_start): np.float32(r.total_value)
        for r in A.float32_fold_totals(shuffled.closed_kept()).collect()
    }
    assert f32.keys() == f32b.keys()
    assert all(f32[k].tobytes() == f32b[k].tobytes() for k in f32)


def test_reports_from_a_landed_log(spark, sf001, log, tmp_path):
    from eventide.plans.replay import Replay, land_log

    records, registry = log
    path = land_log(records, registry, str(tmp_path / "landed"))
    landed = Replay.from_landed(spark, path)
    direct = replay(records, registry, land=LAND_NONE)
    assert landed.final_totals().exceptAll(direct.final_totals()).count() == 0
    assert landed.rejected.count() == direct.rejected.count()
    hourly = Replay.from_landed(spark, path, "1 hour")
    assert hourly.final_totals().count() == replay(records, registry, "1 hour", land=LAND_NONE).final_totals().count()
