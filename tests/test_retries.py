"""Finding producer retries: which records count as copies, and how often the log is shuffled for it."""

import pytest
from rows import VALID, at, records_df, registry_df

from eventide.operators.dedup import copies_of_earlier_records
from eventide.plans.monitoring import retry_corrections
from eventide.plans.quality import redelivered_records
from eventide.session import session_settings

FAR = 1 << 18  # offsets are ranked in chunks of this size


@pytest.fixture()
def planned_as_written(spark):
    """Plans show all their steps before they run, and joins are those for large tables."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture()
def tables_dir(spark, scratch_dir):
    rows = [
        ("TYPE1", VALID, 1000, 0, 0),
        ("TYPE1", VALID, 1000, 0, 1),
        ("TYPE1", VALID, 2000, 0, 2),
        ("TYPE1", VALID, 2000, 0, 2),
        ("TYPE1", VALID, 9000, 0, 3),
    ]
    records_df(spark, rows).write.parquet(f"{scratch_dir}/topic_records.parquet")
    registry_df(spark).write.parquet(f"{scratch_dir}/message_types.parquet")
    return scratch_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nulls_match_only_nulls_and_copies_may_lie_far_apart(spark):
    same = [("k", "v", 5), (None, "v", 5), ("v", None, 5), ("k", "v", None), (None, None, None), ("", "v", 5)]
    rows = [(*content, 0, i + n * FAR) for n in range(3) for i, content in enumerate(same)]
    rows += [("k", "v", 5, 1, 0), ("k", "v", 6, 0, 100), ("kv", "", 5, 0, 101), ("k", "V", 5, 0, 102)]
    found = copies_of_earlier_records(records_df(spark, rows))
    assert found.columns == ["partition", "offset", "first_offset", "copy_number"]
    assert sorted(map(tuple, found.collect())) == [
        (0, i + n * FAR, i, n + 1) for n in (1, 2) for i in range(len(same))
    ]


def test_repeated_rows_are_no_retries(spark, tables_dir):
    assert [tuple(r) for r in redelivered_records(spark, tables_dir).collect()] == [(0, 1, 0, 2)]
    (total,) = retry_corrections(spark, tables_dir).collect()
    assert total.asDict() == {
        "key": "TYPE1",
        "window_start": at(0).replace(tzinfo=None),
        "window_end": at(5000).replace(tzinfo=None),
        "total_value": 4.5,
        "retry_count": 1,
        "corrected_total": 3.0,
    }


def test_records_meet_their_copies_in_one_join(spark, tables_dir, planned_as_written):
    # The second join adds up chunks of the few copies.
    assert plan(redelivered_records(spark, tables_dir)).count("SortMergeJoin") == 2


def test_corrections_shuffle_the_log_for_retries_once(spark, tables_dir, planned_as_written):
    text = plan(retry_corrections(spark, tables_dir))
    assert text.count("ReadSchema: struct<key:string,value:string,") == 1
