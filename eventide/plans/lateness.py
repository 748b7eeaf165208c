"""Lateness and disposition reports: which records the per-record lateness
rule dropped, why, and what happened to every record of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import after, duration_ms, hour_start, millis_between
from eventide.plans.replay import CLASSIFIED_RECORDS_SQL, FIVE_SECONDS_US, LogSource, log_replay, timed_records_sql

DISPOSITIONS = ["rejected", "late", "closed", "open"]

# Expected-result SQL (DuckDB, tables registered as views under their names).
_TIMED = timed_records_sql(FIVE_SECONDS_US)

LATE_RECORD_AUDIT_SQL = f"""{_TIMED}
SELECT "partition", "offset", key, "timestamp" AS event_time, business_value,
       make_timestamp(we_us) AS window_end, make_timestamp(prev_us) AS stream_time,
       (prev_us - us) // 1000 AS lateness_ms
FROM timed WHERE is_late
"""

DROPPED_LATE_TOTALS_SQL = f"""{_TIMED}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       count(*) AS dropped_count, sum(business_value::DOUBLE) AS dropped_value
FROM timed WHERE is_late GROUP BY ALL
"""

OUT_OF_ORDER_RECORDS_SQL = f"""{_TIMED}
SELECT "partition", "offset", key, "timestamp" AS event_time, make_timestamp(prev_us) AS stream_time, is_late
FROM timed WHERE us < prev_us
"""

RECORD_DISPOSITION_SQL = f"""{_TIMED}
SELECT "partition", "offset", 'rejected' AS disposition, reject_reason AS reason, NULL::TIMESTAMP AS window_start
FROM classified WHERE reject_reason IS NOT NULL
UNION ALL
SELECT "partition", "offset",
       CASE WHEN is_late THEN 'late' WHEN we_us <= (SELECT closing_us FROM closing) THEN 'closed' ELSE 'open' END,
       NULL, make_timestamp(ws_us)
FROM timed
"""

PARTITION_STREAM_TIME_SQL = f"""WITH d AS ({RECORD_DISPOSITION_SQL}),
streams AS (
  SELECT "partition", max("timestamp") AS final_stream_time
  FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NULL GROUP BY 1
)
SELECT d."partition", count(*) AS records,
       count(*) FILTER (WHERE disposition = 'rejected') AS rejected,
       count(*) FILTER (WHERE disposition = 'late') AS late,
       count(*) FILTER (WHERE disposition IN ('closed', 'open')) AS kept,
       min("offset") AS first_offset, max("offset") AS last_offset,
       any_value(streams.final_stream_time) AS final_stream_time
FROM d LEFT JOIN streams ON streams."partition" = d."partition"
GROUP BY d."partition"
"""

STREAM_TIME_JUMPS_SQL = f"""{_TIMED},
late_by_reign AS (SELECT "partition", prev_us, count(*) AS n FROM timed WHERE is_late GROUP BY ALL)
SELECT t."partition", t."offset", t.key, t."timestamp" AS event_time,
       make_timestamp(t.prev_us) AS previous_stream_time, (t.us - t.prev_us) // 1000 AS jump_ms,
       coalesce(l.n, 0) AS late_after
FROM timed t LEFT JOIN late_by_reign l ON l."partition" = t."partition" AND l.prev_us = t.us
WHERE t.prev_us IS NOT NULL AND (t.us - t.prev_us) // 1000 > 60000
"""


def late_record_audit(spark: SparkSession, log: LogSource) -> DataFrame:
    """Every accepted record dropped as late, the stream time that made it
    late and by how many milliseconds."""
    late = log_replay(spark, log).late
    return late.select(
        "partition",
        "offset",
        "key",
        "event_time",
        "business_value",
        "window_end",
        F.col("prev_stream_time").alias("stream_time"),
        millis_between(F.col("prev_stream_time"), F.col("event_time")).alias("lateness_ms"),
    )


def dropped_late_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Per key and window: how many records and how much value were dropped
    as late."""
    late = log_replay(spark, log).late
    return late.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("dropped_count"),
        F.sum(F.col("business_value").cast("double")).alias("dropped_value"),
    )


def out_of_order_records(spark: SparkSession, log: LogSource) -> DataFrame:
    """Accepted records older than their partition's stream time on arrival,
    late or not."""
    timed = log_replay(spark, log).timed
    return timed.where(F.col("event_time") < F.col("prev_stream_time")).select(
        "partition",
        "offset",
        "key",
        "event_time",
        F.col("prev_stream_time").alias("stream_time"),
        "is_late",
    )


def dispositions(rp) -> DataFrame:
    """``partition, offset, disposition, reason, window_start`` for every
    distinct record of a replay."""
    rp.materialize()
    rejected = rp.rejected.select(
        "partition",
        "offset",
        F.lit("rejected").alias("disposition"),
        F.col("reject_reason").alias("reason"),
        F.lit(None).cast("timestamp").alias("window_start"),
    )
    closing = rp.closing_time()
    state = (
        F.when(F.col("is_late"), F.lit("late"))
        .when(after(F.col("window_end"), rp.grace) <= closing, F.lit("closed"))
        .otherwise(F.lit("open"))
    )
    accepted = rp.timed.select(
        "partition",
        "offset",
        state.alias("disposition"),
        F.lit(None).cast("string").alias("reason"),
        "window_start",
    )
    return rejected.unionByName(accepted)


def record_disposition(spark: SparkSession, log: LogSource) -> DataFrame:
    """Every distinct record exactly once: rejected, late, closed or open."""
    return dispositions(log_replay(spark, log))


def partition_stream_time(spark: SparkSession, log: LogSource) -> DataFrame:
    """Per log partition: record counts by outcome, offset range and final
    stream time (null when the partition has no accepted record)."""
    rp = log_replay(spark, log)
    d = dispositions(rp)
    counts = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("disposition") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("disposition") == "late", 1)).alias("late"),
        F.count(F.when(F.col("disposition").isin("closed", "open"), 1)).alias("kept"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    out = counts.join(rp.stream_times.partitions, "partition", "left")
    return out.select(
        "partition", "records", "rejected", "late", "kept", "first_offset", "last_offset", "final_stream_time"
    )


def stream_time_jumps(
    spark: SparkSession, log: LogSource, threshold: dt.timedelta | int | str = dt.timedelta(seconds=60)
) -> DataFrame:
    """Accepted records that pushed their partition's stream time forward by
    more than ``threshold``, with how many later records were late while the
    stream time stood at that record's event time."""
    timed = log_replay(spark, log).timed
    limit_ms = duration_ms(threshold)
    jump = millis_between(F.col("event_time"), F.col("prev_stream_time"))
    jumps = timed.where(F.col("prev_stream_time").isNotNull() & (jump > limit_ms)).select(
        "partition",
        "offset",
        "key",
        "event_time",
        F.col("prev_stream_time").alias("previous_stream_time"),
        jump.alias("jump_ms"),
    )
    # Stream time only rises, and a jump record is the first to reach its
    # event time, so the late records judged against exactly that stream
    # time are the ones that came during its reign.
    late_by_stream = (
        timed.where(F.col("is_late"))
        .groupBy("partition", F.col("prev_stream_time").alias("_reign"))
        .agg(F.count(F.lit(1)).alias("late_after"))
    )
    cond = (jumps["partition"] == late_by_stream["partition"]) & (jumps["event_time"] == late_by_stream["_reign"])
    out = jumps.join(late_by_stream, cond, "left")
    return out.select(
        jumps["partition"],
        "offset",
        "key",
        "event_time",
        "previous_stream_time",
        "jump_ms",
        F.coalesce(F.col("late_after"), F.lit(0)).cast("bigint").alias("late_after"),
    )


PRODUCER_LATENESS_SQL = f"""{_TIMED}
SELECT generator_name,
       make_timestamp(us - (us % 3600000000)) AS hour_start,
       count(*) AS records,
       count(*) FILTER (WHERE is_late) AS late_records,
       coalesce(sum(business_value::DOUBLE) FILTER (WHERE is_late), 0.0) AS late_value,
       max((prev_us - us) // 1000) FILTER (WHERE is_late) AS max_lateness_ms
FROM timed GROUP BY ALL
"""


def producer_lateness(spark: SparkSession, log: LogSource) -> DataFrame:
    """Per producer and UTC hour of event time: accepted records, how many
    were dropped as late, their value and the worst lateness.  A producer
    whose clock runs behind shows late records in every partition; a slow
    partition shows them for every producer."""
    timed = log_replay(spark, log).timed
    lateness_ms = millis_between(F.col("prev_stream_time"), F.col("event_time"))
    late = F.col("is_late")
    return timed.groupBy("generator_name", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.coalesce(F.sum(F.when(late, F.col("business_value").cast("double"))), F.lit(0.0)).alias("late_value"),
        F.max(F.when(late, lateness_ms)).alias("max_lateness_ms"),
    )
