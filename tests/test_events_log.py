"""The shared ``events`` table read as a message log: each event becomes a
keyed JSON record (type as key, value as businessValue, event id as offset)
and the replay's counts and totals are checked against known figures."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tables import data_root
from eventide.functions.json_codec import encode_envelope
from eventide.operators import aggregates as A
from eventide.plans.replay import LAND_NONE, replay

EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]

# Per scale: rows, 5 s groups, closed 5 s groups, 1 h groups, closed 1 h groups,
# and with every event_id % 7 == 3 moved back 10 minutes: out-of-order rows,
# late rows with 5 s windows, late rows with 1 h windows.
EXPECTED = {
    "sf0.001": (1000, 1000, 999, 868, 867, 29, 29, 2),
    "sf0.01": (10000, 9990, 9989, 3385, 3380, 1300, 1299, 151),
}

DECIMAL_TOTALS_SQL = """
WITH records AS (
  SELECT event_id AS off, event_type AS key, epoch_us(ts) // 1000 AS ms, value::FLOAT AS v FROM events
), windowed AS (
  SELECT *, ms // 5000 * 5000 AS ws, ms // 5000 * 5000 + 5000 AS we,
         max(ms) OVER (ORDER BY off) AS stream_time
  FROM records
)
SELECT key, ws, sum(v::DOUBLE::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_value
FROM windowed
WHERE we > stream_time AND we <= (SELECT max(ms) FROM records)
GROUP BY key, ws
"""


def _log(spark, folder, disorder=False):
    events = spark.read.parquet(f"{folder}/events.parquet")
    ts = F.timestamp_millis(F.unix_millis(F.col("ts").cast("timestamp")))
    if disorder:
        ts = F.when(F.col("event_id") % 7 == 3, ts - F.expr("INTERVAL 600 SECONDS")).otherwise(ts)
    name = F.concat(F.lit("Generator "), (F.col("user_id") % 3 + 1).cast("string"))
    return events.select(
        F.col("event_type").alias("key"),
        encode_envelope(name, F.col("event_type"), F.col("value").cast("float")).alias("value"),
        ts.alias("timestamp"),
        F.lit(0).alias("partition"),
        F.col("event_id").alias("offset"),
    )


def _registry(spark):
    return spark.createDataFrame(
        [(t, i, t, None) for i, t in enumerate(EVENT_TYPES)],
        "type_name string, ordinal int, description string, registered_at timestamp",
    )


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_group_and_late_counts(spark, scale):
    folder = str(data_root() / scale)
    rows, g5, c5, g1h, c1h, ooo, late5, late1h = EXPECTED[scale]
    reg = _registry(spark)
    five = replay(_log(spark, folder), reg, land=LAND_NONE)
    hour = replay(_log(spark, folder), reg, "1 hour", land=LAND_NONE)
    assert five.accepted.count() == rows
    assert five.kept.select("key", "window_start").distinct().count() == g5
    assert five.final_totals().count() == c5
    assert hour.kept.select("key", "window_start").distinct().count() == g1h
    assert hour.final_totals().count() == c1h

    d5 = replay(_log(spark, folder, disorder=True), reg, land=LAND_NONE)
    d1h = replay(_log(spark, folder, disorder=True), reg, "1 hour", land=LAND_NONE)
    assert d5.timed.where(F.col("event_time") < F.col("prev_stream_time")).count() == ooo
    assert d5.late.count() == late5
    assert d1h.late.count() == late1h


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_decimal_totals_match_sql(spark, scale):
    folder = str(data_root() / scale)
    rp = replay(_log(spark, folder), _registry(spark), land=LAND_NONE)
    got = {
        (r.key, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): r.total_value
        for r in A.decimal_totals(rp.closed_kept()).collect()
    }
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{folder}/events.parquet')")
    want = {(k, ws): v for k, ws, v in con.execute(DECIMAL_TOTALS_SQL).fetchall()}
    assert got == want
