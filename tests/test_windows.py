"""Windows, per-record lateness, closing time and the float32 fold."""

import datetime as dt

import numpy as np
import pytest

from eventide.operators import aggregates as A
from eventide.operators.fold_kernel import segmented_float32_sums
from eventide.plans.replay import LAND_NONE, replay
from rows import EPOCH, payload, records_df, registry_df


def _ms(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1000)


# One partition, 5 s windows: (offset, key, ms, value).
LOG = [
    (0, "TYPE1", 1000, "1.5"),
    (1, "TYPE2", 2000, "2.0"),
    (2, "TYPE1", 4999, "2.5"),
    (3, "TYPE1", 3000, "0.25"),
    (4, "TYPE2", 5000, "4.0"),
    (5, "TYPE1", 4000, "8.0"),
    (6, "TYPE2", 9999, "0.5"),
    (7, "TYPE3", 21000, "1.0"),
]


def _log(spark, rows=LOG, partition=0):
    return records_df(
        spark, [(k, payload(mtype=f'"{k}"', value=v), ms, partition, off) for off, k, ms, v in rows]
    )


def test_final_totals_follow_per_record_lateness(spark):
    rp = replay(_log(spark), registry_df(spark), land=LAND_NONE)
    got = {(r.key, _ms(r.window_start)): r.total_value for r in rp.final_totals().collect()}
    assert got == {("TYPE1", 0): 4.25, ("TYPE2", 0): 2.0, ("TYPE2", 5000): 4.5}
    late = [r.offset for r in rp.late.collect()]
    assert late == [5]


def test_open_windows_and_running_totals(spark):
    rp = replay(_log(spark), registry_df(spark), land=LAND_NONE)
    opened = {(r.key, _ms(r.window_start)): r.total_value for r in rp.open_totals().collect()}
    assert opened == {("TYPE3", 20000): 1.0}
    running = {r.offset: r.running_total for r in A.running_totals(rp.kept).collect()}
    assert running == {0: 1.5, 1: 2.0, 2: 4.0, 3: 4.25, 4: 4.0, 6: 4.5, 7: 1.0}


def test_copies_count_once_and_rejected_never_move_stream_time(spark):
    rows = LOG + [(2, "TYPE1", 4999, "2.5")]  # a copy of offset 2
    df = _log(spark, rows).unionByName(
        # made-up damaged record far in the future: rejected, must not close windows
        records_df(spark, [("TYPE1", "not json", 999_999, 0, 8)])
    )
    rp = replay(df, registry_df(spark), land=LAND_NONE)
    got = {(r.key, _ms(r.window_start)): r.total_value for r in rp.final_totals().collect()}
    assert got == {("TYPE1", 0): 4.25, ("TYPE2", 0): 2.0, ("TYPE2", 5000): 4.5}


def test_closing_time_is_smallest_partition_stream_time(spark):
    other = records_df(spark, [("TYPE4", payload(mtype='"TYPE4"', value="1"), 7000, 1, 0)])
    rp = replay(_log(spark).unionByName(other), registry_df(spark), land=LAND_NONE)
    got = {(r.key, _ms(r.window_start)) for r in rp.final_totals().collect()}
    # Partition 1 stands at 7000 ms: only windows ending by then are closed.
    assert got == {("TYPE1", 0), ("TYPE2", 0)}


def test_lateness_is_per_partition(spark):
    rows = [(0, "TYPE1", 20000, "1"), (1, "TYPE1", 1000, "2")]
    p0 = _log(spark, rows, partition=0)
    p1 = records_df(spark, [("TYPE1", payload(value="4"), 1500, 1, 0), ("TYPE1", payload(value="8"), 30000, 1, 1)])
    rp = replay(p0.unionByName(p1), registry_df(spark), land=LAND_NONE)
    late = {(r.partition, r.offset) for r in rp.late.collect()}
    assert late == {(0, 1)}


def test_small_chunks_give_the_same_stream_time(spark):
    rows = [(i, "TYPE1", (i * 7919) % 50000, "1") for i in range(200)]
    base = replay(_log(spark, rows), registry_df(spark), land=LAND_NONE)
    tiny = replay(_log(spark, rows), registry_df(spark), land=LAND_NONE, chunk_size=4)
    a = {(r.offset, r.prev_stream_time, r.is_late) for r in base.timed.collect()}
    b = {(r.offset, r.prev_stream_time, r.is_late) for r in tiny.timed.collect()}
    assert a == b


@pytest.mark.parametrize(
    "values,expected",
    [(["16777216", "1", "1"], 16777216.0), (["0.1"] * 10, float(np.float32(1.0000001)))],
)
def test_float32_fold(spark, values, expected):
    rows = [(i, "TYPE1", 100 + i, v) for i, v in enumerate(values)] + [(len(values), "TYPE2", 60000, "1")]
    rp = replay(_log(spark, rows), registry_df(spark), land=LAND_NONE)
    got = {r.key: r.total_value for r in A.float32_fold_totals(rp.closed_kept()).collect()}
    assert np.float32(got["TYPE1"]) == np.float32(expected)


def test_segmented_fold_matches_sequential_loop():
    rng = np.random.default_rng(7)
    values = rng.normal(0, 1e4, 500).astype(np.float32)
    starts = np.array([0, 1, 5, 6, 100, 399], dtype=np.int64)
    got = segmented_float32_sums(values, starts, np.float32(3.5))
    bounds = list(starts) + [len(values)]
    for s in range(len(starts)):
        acc = np.float32(3.5) if s == 0 else np.float32(0)
        for v in values[bounds[s] : bounds[s + 1]]:
            acc = np.float32(acc + v)
        assert got[s].tobytes() == acc.tobytes()


def test_decimal_totals_round_half_away_from_zero(spark):
    rows = [(0, "TYPE1", 0, "0.125"), (1, "TYPE1", 1, "2.675"), (2, "TYPE2", 60000, "1")]
    rp = replay(_log(spark, rows), registry_df(spark), land=LAND_NONE)
    got = {r.key: r.total_value for r in A.decimal_totals(rp.closed_kept()).collect()}
    # 0.125 is exact and rounds up; 2.675 as a float is 2.67499995...
    assert str(got["TYPE1"]) == "2.80"


def test_hot_groups_are_split_with_the_same_running_totals(spark):
    # Three made-up partitions feeding one hot key and window, plus a cold key.
    rows = []
    for part in range(3):
        for i in range(40):
            rows.append(("TYPE1", payload(value=str(1 + (i % 5) * 0.25)), 1000 + i, part, i * 3))
    rows.append(("TYPE2", payload(mtype='"TYPE2"', value="2"), 1500, 0, 500))
    rp = replay(records_df(spark, rows), registry_df(spark), land=LAND_NONE)
    plain = {(r.partition, r.offset): r.running_total for r in A.running_totals(rp.kept).collect()}
    split = {(r.partition, r.offset): r.running_total for r in A.running_totals(rp.kept, hot_group_rows=10).collect()}
    assert plain.keys() == split.keys()
    for k, v in plain.items():
        assert split[k] == pytest.approx(v, rel=1e-12)
    ordered = sorted((k for k in plain if k != (0, 500)))
    running = 0.0
    values = {(r.partition, r.offset): r.business_value for r in rp.kept.collect()}
    for k in ordered:
        running += values[k]
        assert split[k] == pytest.approx(running, rel=1e-12)
