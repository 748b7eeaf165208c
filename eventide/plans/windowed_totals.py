"""Windowed totals of the message log: the streaming consumer as a batch
replay, plus its variants (hourly, decimal, float32, open windows, running
updates) and its outputs (result table, text lines, keyed JSON records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import window_end, window_start
from eventide.operators import aggregates as A
from eventide.plans.replay import (
    CLASSIFIED_RECORDS_SQL,
    FIVE_SECONDS_US,
    ONE_HOUR_US,
    LogSource,
    Replay,
    log_replay,
    timed_records_sql,
)
from eventide.schemas import DEFAULT_WINDOW, MESSAGE_COLUMNS, WINDOW_TOTAL_COLUMNS
from eventide.session import new_work_folder
from eventide.sources import results as R
from eventide.sources.files import append_new

HOUR = "1 hour"


# Expected-result SQL (DuckDB, tables registered as views under their names).
def _closed_totals_sql(window_us: int, group: str = "") -> str:
    return f"""{timed_records_sql(window_us)}
SELECT {group} key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""


FINAL_TOTALS_SQL = _closed_totals_sql(FIVE_SECONDS_US)
HOURLY_FINAL_TOTALS_SQL = _closed_totals_sql(ONE_HOUR_US)
GENERATOR_HOURLY_TOTALS_SQL = _closed_totals_sql(ONE_HOUR_US, "generator_name,")

OPEN_WINDOW_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM timed WHERE NOT is_late AND we_us > (SELECT closing_us FROM closing)
GROUP BY ALL
"""

DECIMAL_WINDOW_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_value
FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""

FLOAT32_WINDOW_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       list_reduce(list(business_value ORDER BY "partition", "offset"), lambda a, x: a + x, 0::FLOAT)
         AS total_value
FROM timed WHERE NOT is_late AND we_us <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""

WINDOWED_SUM_SQL = f"""
SELECT key, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000 + 5000000) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NULL
GROUP BY ALL
"""

SUM_BY_KEY_SQL = f"""
SELECT key, sum(business_value::DOUBLE) AS total_value
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NULL GROUP BY key
"""

DROP_LATE_RECORDS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, "timestamp" AS event_time, "partition", "offset", generator_name, message_type, business_value
FROM timed WHERE NOT is_late
"""

RUNNING_WINDOW_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT "partition", "offset", key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) OVER (PARTITION BY key, ws_us ORDER BY "partition", "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM timed WHERE NOT is_late
"""

UPSERTED_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value,
       we_us <= (SELECT closing_us FROM closing) AS is_closed
FROM timed WHERE NOT is_late
GROUP BY ALL
"""


def run_windowed_totals_job(rp: Replay, out_dir: str) -> dict[str, str]:
    """The full job: quarantine table, results table and result lines.

    Writes ``quarantine/`` (rejected records with reason), ``results/``
    (closed window totals) and ``lines/`` (one ``KEY = TOTAL`` text line per
    result) under ``out_dir``.  Each output is written once: rerunning
    after a stop skips outputs already committed, so no result row is
    duplicated.  The lines are derived from the committed results table,
    so both always agree.
    """
    out = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("quarantine", "results", "lines")}
    rp.materialize()
    R.write_table_once(rp.rejected, out["quarantine"], ["partition", "offset"])
    R.write_table_once(rp.final_totals().select(*WINDOW_TOTAL_COLUMNS), out["results"], ["key", "window_start"])
    spark = rp.landed.sparkSession
    R.write_lines_once(spark.read.parquet(out["results"]), out["lines"])
    return out


def windowed_totals_job(spark: SparkSession, log: LogSource) -> DataFrame:
    """Final total per key and closed 5-second window, bad records set aside
    and late ones dropped; runs the whole job and returns the results table."""
    out = run_windowed_totals_job(log_replay(spark, log), new_work_folder(spark, "windowed-totals"))
    return spark.read.parquet(out["results"])


def final_totals(spark: SparkSession, log: LogSource, window=DEFAULT_WINDOW) -> DataFrame:
    """Closed-window totals without writing any output."""
    return log_replay(spark, log, window).final_totals()


def hourly_final_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Final per-key totals over closed one-hour windows."""
    return final_totals(spark, log, HOUR)


def generator_hourly_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Final hourly totals per producer and record key."""
    rp = log_replay(spark, log, HOUR)
    totals = A.window_totals(rp.closed_kept(), "generator_name")
    return totals.select("generator_name", "key", "window_start", "window_end", "total_value")


def decimal_window_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Final 5-second totals in DECIMAL(18,2), independent of record order."""
    return A.decimal_totals(log_replay(spark, log).closed_kept())


def float32_window_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Final 5-second totals with 32-bit float accumulation in
    (partition, offset) order."""
    return A.float32_fold_totals(log_replay(spark, log).closed_kept())


def open_window_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """Totals of windows still open at the end of the log."""
    return log_replay(spark, log).open_totals()


def windowed_sum(spark: SparkSession, log: LogSource, window=DEFAULT_WINDOW) -> DataFrame:
    """Total per key and tumbling window over all accepted records, late
    records and open windows included."""
    acc = log_replay(spark, log).accepted
    windowed = acc.withColumn("window_start", window_start(F.col("event_time"), window))
    windowed = windowed.withColumn("window_end", window_end(F.col("window_start"), window))
    return A.window_totals(windowed)


def sum_by_key(spark: SparkSession, log: LogSource) -> DataFrame:
    """Total per record key over all accepted records, no windows."""
    return A.sum_by_key(log_replay(spark, log).accepted)


def drop_late_records(spark: SparkSession, log: LogSource) -> DataFrame:
    """Accepted records whose window was still open when they arrived."""
    return log_replay(spark, log).kept.select(*MESSAGE_COLUMNS)


def running_window_totals(spark: SparkSession, log: LogSource) -> DataFrame:
    """For each kept record, its key and window's running total so far."""
    rp = log_replay(spark, log).materialize()
    # Accepted records per key and window bound each group's size from above.
    accepted = rp.landed.where(F.col("accepted"))
    sizes = accepted.groupBy("key", window_start(F.col("event_time"), DEFAULT_WINDOW).alias("window_start")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return A.running_totals(rp.kept, group_sizes=sizes).select(
        "partition", "offset", "key", "window_start", "window_end", "running_total"
    )


def final_result_lines(spark: SparkSession, log: LogSource) -> DataFrame:
    """``<key> = <total>`` per closed window, written to a text folder and
    read back."""
    folder = new_work_folder(spark, "result-lines")
    R.write_lines_once(final_totals(spark, log), folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def publish_window_totals(spark: SparkSession, log: LogSource, out_dir: str | None = None) -> DataFrame:
    """Closed totals as keyed JSON records ``{"totalValue": ...}``, appended
    once each to the output log folder ``out_dir`` (a new one by default), also
    after a restart or when more windows have closed; returns the folder read back."""
    folder = out_dir or new_work_folder(spark, "published-totals")
    append_new(R.total_records(final_totals(spark, log)), folder, ["key", "window_start"])
    return spark.read.parquet(folder)


def replace_range(existing: DataFrame, recomputed: DataFrame, start, end) -> DataFrame:
    """``existing`` with its rows of ``window_start`` in ``[start, end)``
    replaced by the rows of ``recomputed`` in that range."""
    in_range = (F.col("window_start") >= F.lit(start).cast("timestamp")) & (
        F.col("window_start") < F.lit(end).cast("timestamp")
    )
    kept = existing.select(*WINDOW_TOTAL_COLUMNS).where(~in_range)
    return kept.unionByName(recomputed.select(*WINDOW_TOTAL_COLUMNS).where(in_range))


def replace_window_range(
    spark: SparkSession, log: LogSource, existing_path: str, start, end, out_path: str | None = None
) -> DataFrame:
    """Recompute closed totals for ``[start, end)`` from the whole log (late
    and closing rules need records outside the range) and merge them into
    the results table at ``existing_path``.  The merged table is written,
    once, as a new table folder (``out_path``) rather than over the input;
    returns it read back."""
    recomputed = final_totals(spark, log).where(
        (F.col("window_start") >= F.lit(start).cast("timestamp"))
        & (F.col("window_start") < F.lit(end).cast("timestamp"))
    )
    existing = spark.read.parquet(existing_path)
    merged = replace_range(existing, recomputed, start, end)
    out_path = out_path or new_work_folder(spark, "replaced-range")
    R.write_table_once(merged, out_path, ["key", "window_start"])
    return spark.read.parquet(out_path).select(*WINDOW_TOTAL_COLUMNS)


HOT_KEY_WINDOW_SHARE_SQL = f"""WITH totals AS ({FINAL_TOTALS_SQL})
SELECT window_start, window_end, count(*) AS keys,
       arg_max(key, (total_value, key)) AS top_key,
       max(total_value) AS top_value,
       sum(total_value) AS window_value,
       count(*) FILTER (WHERE total_value = (SELECT max(t2.total_value) FROM totals t2
                                             WHERE t2.window_start = totals.window_start)) AS tied_keys
FROM totals GROUP BY window_start, window_end
"""


def hot_key_window_share(spark: SparkSession, log: LogSource) -> DataFrame:
    """Per closed 5-second window: how many keys it holds, the key with the
    largest total (ties to the greatest key name), that total, the window's
    total over all keys, and how many keys tie for the top.  Shows how
    concentrated the value is, the skew partial aggregation absorbs."""
    # Keys with one total are counted first, so ties need no second pass over the doubles.
    same = final_totals(spark, log).groupBy("window_start", "window_end", "total_value")
    same = same.agg(F.count(F.lit(1)).alias("keys"), F.max("key").alias("key"))
    top = F.max_by(F.struct("key", "total_value", "keys"), "total_value").alias("top")
    value = F.sum(F.col("total_value") * F.col("keys")).alias("window_value")
    windows = same.groupBy("window_start", "window_end").agg(F.sum("keys").alias("keys"), top, value)
    return windows.select(
        "window_start",
        "window_end",
        "keys",
        F.col("top.key").alias("top_key"),
        F.col("top.total_value").alias("top_value"),
        "window_value",
        F.col("top.keys").alias("tied_keys"),
    )


GRACE_PERIOD_TOTALS_SQL = f"""{timed_records_sql(FIVE_SECONDS_US)}
SELECT key, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       sum(business_value::DOUBLE) AS total_value
FROM timed
WHERE (prev_us IS NULL OR we_us + 600000000 > prev_us) AND we_us + 600000000 <= (SELECT closing_us FROM closing)
GROUP BY ALL
"""


def grace_period_totals(spark: SparkSession, log: LogSource, grace="10 minutes") -> DataFrame:
    """Closed 5-second totals that wait ``grace`` for late records before a window closes."""
    return log_replay(spark, log).with_rules(grace=grace).final_totals()
