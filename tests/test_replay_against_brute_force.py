"""The Spark replay against the record-by-record model on real tables,
including the odd copy with nulls, repeated rows and repeated keys."""

import math

import numpy as np
import pandas as pd
import pytest

from brute_force import final_totals, float32_totals, walk
from tables import data_root, table_folders
from eventide.plans import quality, windowed_totals


def _load(folder):
    log = pd.read_parquet(f"{folder}/topic_records.parquet")
    ts = log["timestamp"]
    us = [None if pd.isna(t) else int(t.value // 1000) for t in ts]
    records = [
        {
            "key": None if pd.isna(k) else k,
            "value": None if v is None or (isinstance(v, float) and math.isnan(v)) else v,
            "ts_us": u,
            "partition": int(p),
            "offset": int(o),
        }
        for k, v, u, p, o in zip(log["key"], log["value"], us, log["partition"], log["offset"])
    ]
    registry = set(pd.read_parquet(f"{folder}/message_types.parquet")["type_name"])
    return records, registry


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


@pytest.fixture(scope="module", params=table_folders("sf0.001", "odd"))
def case(request):
    folder = str(data_root() / request.param)
    records, registry = _load(folder)
    outcomes, closing, final_stream = walk(records, registry)
    return folder, outcomes, closing, final_stream


def test_quarantine_reasons(spark, case):
    folder, outcomes, _, _ = case
    got = {
        (r.partition, r.offset): r.reject_reason
        for r in quality.quarantine_records(spark, folder).select("partition", "offset", "reject_reason").collect()
    }
    want = {k: v["reason"] for k, v in outcomes.items() if v["reason"] is not None}
    assert got == want


def test_accepted_fields(spark, case):
    folder, outcomes, _, _ = case
    rows = quality.accepted_messages(spark, folder).collect()
    want = {k: v for k, v in outcomes.items() if v["reason"] is None}
    assert {(r.partition, r.offset) for r in rows} == set(want)
    for r in rows:
        w = want[(r.partition, r.offset)]
        assert r.key == w["key"]
        assert r.generator_name == w["generator_name"]
        assert r.message_type == w["message_type"]
        assert np.float32(r.business_value) == w["business_value"]


def test_final_totals(spark, case):
    folder, outcomes, closing, _ = case
    want = final_totals(outcomes, closing)
    got = {
        (r.key, _us(r.window_start)): r.total_value
        for r in windowed_totals.windowed_totals_job(spark, folder).collect()
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_float32_totals_bit_exact(spark, case):
    folder, outcomes, closing, _ = case
    want = float32_totals(outcomes, closing)
    got = {
        (r.key, _us(r.window_start)): np.float32(r.total_value)
        for r in windowed_totals.float32_window_totals(spark, folder).collect()
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].tobytes() == v.tobytes(), k


def test_drop_late_records(spark, case):
    folder, outcomes, _, _ = case
    got = {(r.partition, r.offset) for r in windowed_totals.drop_late_records(spark, folder).collect()}
    want = {k for k, v in outcomes.items() if v["reason"] is None and not v["late"]}
    assert got == want
