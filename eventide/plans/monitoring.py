"""Reports for watching the flow: totals for a dashboard, totals inflated by producer retries, what a longer
grace period would save, and when each producer was sending."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms, window_end, window_start
from eventide.operators.dedup import copies_of_earlier_records
from eventide.plans.quality import REDELIVERED_RECORDS_SQL, read_records
from eventide.plans.replay import CLASSIFIED_RECORDS_SQL, FIVE_SECONDS_US, LogSource, log_replay, timed_records_sql
from eventide.session import new_work_folder
from eventide.sources import results as R

LEVELS = {"minute": "1 minute", "hour": "1 hour", "day": "1 day"}
GRACE_SECONDS = (0, 5, 30, 60, 600, 3600)
LONGEST_SILENCE = "60 seconds"

# Expected-result SQL (DuckDB, tables registered as views under their names).
TOTALS_ROLLUP_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)},
totals AS (
  SELECT key, ws_us, sum(business_value::DOUBLE) AS total_value
  FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing) GROUP BY ALL
),
levels(level, size) AS (VALUES ('minute', 60000000), ('hour', 3600000000), ('day', 86400000000)),
placed AS (SELECT *, ws_us - ws_us % size AS start_us FROM totals, levels)
SELECT level, make_timestamp(start_us) AS bucket_start, key, sum(total_value) AS total_value,
       count(*) AS window_count, start_us + size <= (SELECT closing_us FROM closing) AS is_complete
FROM placed GROUP BY GROUPING SETS ((level, size, start_us, key), (level, size, start_us))
"""

RETRY_CORRECTIONS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)},
retries AS ({REDELIVERED_RECORDS_SQL})
SELECT t.key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value, count(r."offset") AS retry_count,
       sum(business_value::DOUBLE) FILTER (WHERE r."offset" IS NULL) AS corrected_total
FROM timed t LEFT JOIN retries r ON r."partition" = t."partition" AND r."offset" = t."offset"
WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY t.key, ws_us, we_us HAVING count(r."offset") > 0
"""

GRACE_TRADEOFF_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)},
graces(grace) AS (VALUES (0), (5), (30), (60), (600), (3600)),
judged AS (
  SELECT grace, key, business_value, we_us + grace * 1000000::BIGINT AS close_us,
         coalesce(we_us + grace * 1000000::BIGINT <= prev_us, false) AS late
  FROM timed, graces
),
dropped AS (SELECT grace, count(*) AS n, sum(business_value::DOUBLE) AS v FROM judged WHERE late GROUP BY grace),
results AS (SELECT DISTINCT grace, key, close_us FROM judged WHERE NOT late),
counted AS (
  SELECT grace, count(*) FILTER (WHERE close_us <= (SELECT closing_us FROM closing)) AS closed,
         count(*) FILTER (WHERE close_us > (SELECT closing_us FROM closing)) AS open
  FROM results GROUP BY grace
)
SELECT grace::BIGINT AS grace_seconds, coalesce(n, 0) AS late_records, coalesce(v, 0.0) AS late_value,
       coalesce(closed, 0) AS closed_results, coalesce(open, 0) AS open_results
FROM graces LEFT JOIN dropped USING (grace) LEFT JOIN counted USING (grace)
"""

PRODUCER_SESSIONS_SQL = f"""
WITH sent AS (
  SELECT generator_name, "timestamp" AS sent_at, business_value::DOUBLE AS v,
         lag("timestamp") OVER (PARTITION BY generator_name ORDER BY "timestamp") AS before
  FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR sent_at - before > INTERVAL 60 SECONDS)
              OVER (PARTITION BY generator_name ORDER BY sent_at) AS session
  FROM sent
),
sessions AS (
  SELECT generator_name, session, min(sent_at) AS session_start, max(sent_at) AS session_end,
         count(*) AS record_count, sum(v) AS total_value
  FROM numbered GROUP BY ALL
)
SELECT generator_name, session_start, session_end,
       lag(session_end) OVER (PARTITION BY generator_name ORDER BY session) AS previous_end,
       record_count, total_value
FROM sessions
"""


def totals_rollup_job(spark: SparkSession, log: LogSource, out_dir: str | None = None) -> DataFrame:
    """Closed 5-second totals added up to UTC minutes, hours and days, per key and (with a null key) over all keys.

    ``is_complete`` tells that no window of the bucket is still open.  The rollup is written once, to ``out_dir``
    (a new folder by default), and read back.
    """
    rp = log_replay(spark, log)

    def add_up(*columns: str):
        return [F.sum(c).alias(c) for c in columns]

    # Minutes come first, so the three levels are built from far fewer rows.
    minutes = (
        rp.final_totals()
        .withColumn("window_count", F.lit(1))
        .groupBy("key", window_start(F.col("window_start"), LEVELS["minute"]).alias("minute"))
        .agg(*add_up("total_value", "window_count"))
    )
    buckets = [
        F.struct(F.lit(level).alias("level"), start.alias("bucket_start"), window_end(start, size).alias("bucket_end"))
        for level, size in LEVELS.items()
        for start in [window_start(F.col("minute"), size)]
    ]
    placed = minutes.select("key", "total_value", "window_count", F.inline(F.array(*buckets)))
    bucket = [F.col(c) for c in ("level", "bucket_start", "bucket_end")]
    key = F.col("key")
    rollup = placed.groupingSets([[*bucket, key], bucket], *bucket, key).agg(*add_up("total_value", "window_count"))
    complete = (F.col("bucket_end") <= rp.closing_time()).alias("is_complete")
    folder = out_dir or new_work_folder(spark, "totals-rollup")
    rows = rollup.select("level", "bucket_start", "key", "total_value", "window_count", complete)
    R.write_table_once(rows, folder, ["level", "bucket_start", "key"])
    return spark.read.parquet(folder)


def retry_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-second totals that count a producer's retries again, with the total without them."""
    retries = copies_of_earlier_records(read_records(spark, tables_dir)).select("partition", "offset", "first_offset")
    rp = log_replay(spark, tables_dir)
    # An equality that lets nulls match adds no null check to the retries.  With one, their two readers of the log
    # would differ, and Spark would shuffle it for each.
    same_record = [F.col(f"kept.{c}").eqNullSafe(F.col(f"retry.{c}")) for c in ("partition", "offset")]
    kept = rp.closed_kept().drop("window_end").alias("kept").join(retries.alias("retry"), same_record, "left")
    value, first = F.col("business_value").cast("double"), F.col("first_offset")
    totals = kept.groupBy("key", "window_start").agg(
        F.sum(value).alias("total_value"),
        F.count(first).alias("retry_count"),
        F.sum(F.when(first.isNull(), value)).alias("corrected_total"),
    )
    end = window_end(F.col("window_start"), rp.window).alias("window_end")
    totals = totals.select("key", "window_start", end, "total_value", "retry_count", "corrected_total")
    return totals.where("retry_count > 0")


def grace_tradeoff(spark: SparkSession, log: LogSource, grace_seconds: Iterable[int] = GRACE_SECONDS) -> DataFrame:
    """For each grace period: the late records and their value that would still be dropped, and how many
    results would be closed or still held back at the end of the log."""
    rp = log_replay(spark, log)
    graces = sorted(set(grace_seconds))
    end = F.unix_micros("window_end")
    # A record is late under every grace period up to its delay; a result exists if its least delayed record is kept.
    delay = F.coalesce(F.unix_micros("prev_stream_time") - end, F.lit(-(2**62)))
    value = F.col("business_value").cast("double")

    def late(column, g: int):
        return F.coalesce(F.sum(F.when(F.col("delay") >= g * 1_000_000, column)), F.lit(0))

    results = (
        rp.timed.withColumn("delay", delay)
        .groupBy("key", "window_end")
        .agg(
            F.min("delay").alias("least_delay"),
            *(late(F.lit(1), g).alias(f"records_{g}") for g in graces),
            *(late(value, g).alias(f"value_{g}") for g in graces),
        )
        .withColumn("wait", F.unix_micros(rp.closing_time()) - end)
    )

    def row(g: int):
        kept, closed = F.col("least_delay") < g * 1_000_000, F.col("wait") >= g * 1_000_000
        return F.struct(
            F.lit(g).cast("long").alias("grace_seconds"),
            F.coalesce(F.sum(f"records_{g}"), F.lit(0)).cast("long").alias("late_records"),
            F.coalesce(F.sum(f"value_{g}"), F.lit(0)).cast("double").alias("late_value"),
            F.count_if(kept & closed).alias("closed_results"),
            F.count_if(kept & ~closed).alias("open_results"),
        )

    return results.agg(F.array(*map(row, graces)).alias("rows")).select(F.inline("rows"))


def producer_sessions(spark: SparkSession, log: LogSource, silence=LONGEST_SILENCE) -> DataFrame:
    """Per producer, the periods in which no two neighbouring records were more than ``silence`` apart.

    Records in one time slot as long as the silence always share a session.  They are added up first, so
    the ordered pass sees at most one row per producer and slot, however much a producer sends.
    """
    slots = (
        log_replay(spark, log)
        .accepted.groupBy("generator_name", window_start(F.col("event_time"), silence).alias("slot"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("records"),
            F.sum(F.col("business_value").cast("double")).alias("value"),
        )
    )
    in_order = "(PARTITION BY generator_name ORDER BY slot)"
    slots = slots.withColumn("before", F.expr(f"lag(last) OVER {in_order}"))
    pause = F.unix_micros("first") - F.unix_micros("before") > duration_ms(silence) * 1000
    slots = slots.withColumn("starts", F.coalesce(pause, F.lit(True)))
    slots = slots.withColumn("session", F.expr(f"count_if(starts) OVER {in_order}"))
    return (
        slots.groupBy("generator_name", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.min_by("before", "slot").alias("previous_end"),
            F.sum("records").alias("record_count"),
            F.sum("value").alias("total_value"),
        )
        .drop("session")
    )
