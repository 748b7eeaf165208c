"""How long records waited for a consumer group's commit, against a plain loop over records and commits."""

import random

import pytest
from rows import at, records_df

from eventide.operators.offsets import commit_latency
from eventide.plans.consumers import partition_commit_lag
from eventide.schemas import COMMITS_SCHEMA
from eventide.session import session_settings


def commits_df(spark, commits):
    """commits: (group, partition, committed offset, ms)."""
    return spark.createDataFrame([(g, p, o, at(ms), None) for g, p, o, ms in commits], COMMITS_SCHEMA)


def expected(records, commits):
    usable = {(p, o, ms) for _, _, ms, p, o in records if isinstance(ms, int)}
    out = []
    for group in {c[0] for c in commits}:
        for partition in {r[3] for r in records}:
            mine = [r for r in usable if r[0] == partition]
            waits = []
            for _, offset, ms in mine:
                past = [c[3] for c in commits if c[:2] == (group, partition) and c[2] > offset]
                waits += [min(past) - ms] if past else []
            waits.sort()
            n = len(waits)
            figures = (sum(waits) / n, waits[-(-n * 95 // 100) - 1], waits[-1]) if n else (None, None, None)
            out.append((group, partition, n, len(mine) - n, *figures))
    return sorted(out)


@pytest.mark.parametrize("chunk_size", [4, 1 << 14])
@pytest.mark.parametrize("longest", [300, 5_000_000])
def test_waits_equal_a_plain_loop(spark, chunk_size, longest):
    rng = random.Random(longest)
    start = 1 << 20  # older records are gone from the log
    records = [("k", "v", rng.randrange(longest), p, start + o) for p in (0, 1) for o in range(0, 120, 1 + p)]
    records += records[:7]
    records += [("k", "v", None, 0, start + 500), ("k", "v", None, 2, 9), ("k", "v", 5, 3, 0)]
    commits = [(g, p, start + rng.randrange(110), rng.randrange(longest)) for g in ("a", "A") for p in (0, 1) for _ in range(9)]
    commits += commits[:3] + [("a", 3, 0, 50), ("late", 0, start + 10**6, 7), ("gone", 8, 5, 5)]
    found = commit_latency(records_df(spark, records), commits_df(spark, commits), chunk_size)
    rows = sorted(map(tuple, found.collect()))
    assert [r[:4] + r[5:] for r in rows] == [r[:4] + r[5:] for r in expected(records, commits)]
    assert [r[4] for r in rows] == [m and pytest.approx(m) for *_, m, _, _ in expected(records, commits)]


def test_logs_without_commits_and_commits_without_a_log(spark):
    records, commits = [("k", "v", 1, 0, 0)], [("a", 0, 1, 5)]
    assert commit_latency(records_df(spark, records), commits_df(spark, [])).collect() == []
    assert commit_latency(records_df(spark, []), commits_df(spark, commits)).collect() == []


def test_ranking_shuffles_the_log_once(spark, scratch_dir):
    records_df(spark, [("k", "v", 1, 0, 0), ("k", "v", 2, 0, 1)]).write.parquet(f"{scratch_dir}/topic_records.parquet")
    commits_df(spark, [("a", 0, 1, 5)]).write.parquet(f"{scratch_dir}/committed_offsets.parquet")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        found = partition_commit_lag(spark, scratch_dir)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<timestamp:timestamp,partition:int,offset:bigint>") == 1
    assert [tuple(r) for r in found.collect()] == [("a", 0, 1, 1, 4.0, 4, 4)]
