"""Session and time helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms, hour_start, millis_between, window_end, window_start
from eventide.session import CHECKPOINT_DIR_CONF, checkpoint_root, new_work_folder


def test_checkpoint_root_reads_the_session_setting(spark):
    root = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = new_work_folder(spark, "x"), new_work_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")


@pytest.mark.parametrize(
    "size,ms",
    [(5000, 5000), ("5 seconds", 5000), ("1 hour", 3_600_000), (" 2 minutes ", 120_000), (dt.timedelta(seconds=1), 1000)],
)
def test_duration_ms(size, ms):
    assert duration_ms(size) == ms


@pytest.mark.parametrize("size", ["soon", 0, -5, "3 fortnights", True])
def test_duration_ms_rejects(size):
    with pytest.raises((ValueError, TypeError)):
        duration_ms(size)


def test_window_bounds_and_hours_for_any_era(spark):
    rows = [(dt.datetime(1969, 12, 31, 23, 59, 59, 999000),), (dt.datetime(2026, 4, 6, 10, 0, 4, 999000),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(
        window_start(F.col("ts"), "5 seconds").alias("ws"),
        hour_start(F.col("ts")).alias("h"),
        millis_between(F.col("ts"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp")).alias("ms"),
    )
    got = df.select(
        F.unix_millis("ws").alias("ws"), window_end(F.col("ws"), 5000).alias("we"), F.unix_millis("h").alias("h"), "ms"
    ).collect()
    assert got[0].ws == -5000 and got[0].h == -3_600_000
    assert got[1].ws % 5000 == 0 and got[1].h % 3_600_000 == 0
    assert got[0].ms == -1
