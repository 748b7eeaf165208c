"""Totals that are corrected when late records turn up, instead of losing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import hour_start, window_end
from eventide.schemas import DEFAULT_WINDOW
from eventide.session import in_small_splits, new_work_folder
from eventide.sources import results as R
from eventide.sources import tables
from eventide.sources.files import rows_not_in
from eventide.streaming import state
from eventide.streaming.jobs import last_offsets, log_end_offsets, log_stream, run_to_end, start_stateful_batches

HOUR = "1 hour"
CORRECTION_KEYS = ["key", "window_start", "revision"]
LATE_DDL = (
    "partition int, offset long, key string, event_time timestamp, business_value float, "
    "window_start timestamp, window_end timestamp, stream_time timestamp"
)
REVISION_DDL = (
    "key string, window_start timestamp, window_end timestamp, revision int, late_hour timestamp, "
    "late_records long, total_value double"
)


def first_revisions(totals: DataFrame) -> DataFrame:
    """Closed totals as revision 0, without late records."""
    return totals.select(
        "key",
        "window_start",
        "window_end",
        F.lit(0).alias("revision"),
        F.lit(None).cast("timestamp").alias("late_hour"),
        F.lit(0).cast("long").alias("late_records"),
        "total_value",
    )


def corrections(first: DataFrame, late: DataFrame, closing) -> DataFrame:
    """One row for each key, window and hour of stream time with late records, once that hour is over.

    Each includes the records of all earlier hours.  ``first`` holds the totals without late records; a window
    that has none starts from nothing.
    """
    window = ["key", "window_start", "window_end"]
    hours = late.groupBy(*window, hour_start(F.col("stream_time")).alias("late_hour")).agg(
        F.count("*").alias("own_records"), F.sum(F.col("business_value").cast("double")).alias("own_value")
    )
    so_far = Window.partitionBy(*window).orderBy("late_hour")
    numbered = hours.where(window_end(F.col("late_hour"), HOUR) <= F.lit(closing)).select(
        *window,
        "late_hour",
        F.row_number().over(so_far).alias("revision"),
        F.sum("own_records").over(so_far).alias("late_records"),
        F.sum("own_value").over(so_far).alias("late_value"),
    )
    joined = numbered.join(first.select("key", "window_start", "total_value"), ["key", "window_start"], "left")
    value = F.coalesce("total_value", F.lit(0.0)) + F.col("late_value")
    return joined.select(*window, "revision", "late_hour", "late_records", value.alias("total_value"))


def start_corrected_totals(
    records: DataFrame,
    registry: DataFrame,
    work_dir: str,
    *,
    window=DEFAULT_WINDOW,
    end_offsets: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream closed totals to ``work_dir/totals``, late records to ``late`` and corrections to ``corrections``,
    each in a folder per micro-batch.  What is published never changes; a correction is a row of its own."""
    spark = records.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"run={batch_id}"
        R.write_table_once(first_revisions(state.total_rows(batch, window)), f"{work_dir}/totals/{run}", CORRECTION_KEYS)
        R.write_table_once(state.late_rows(batch, window), f"{work_dir}/late/{run}", ["partition", "offset"])
        closing = state.closing_time(batch)
        if closing is not None:
            first = spark.read.schema(REVISION_DDL).parquet(f"{work_dir}/totals")
            found = corrections(first, spark.read.schema(LATE_DDL).parquet(f"{work_dir}/late"), closing)
            if batch_id:
                there = spark.read.schema(f"{REVISION_DDL}, run long").parquet(f"{work_dir}/corrections")
                found = rows_not_in(found, there.where(F.col("run") < batch_id), CORRECTION_KEYS)
            R.write_table_once(found, f"{work_dir}/corrections/{run}", CORRECTION_KEYS)
        else:
            R.write_table_once(spark.createDataFrame([], REVISION_DDL), f"{work_dir}/corrections/{run}")

    outcomes = state.window_outcomes(
        records, registry, window=window, end_offsets=last_offsets(end_offsets), show_late=True
    )
    return start_stateful_batches(outcomes, f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True})


def read_revisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Everything published so far: totals and their corrections."""
    read = spark.read.schema(REVISION_DDL)
    found = read.parquet(f"{work_dir}/totals").unionByName(read.parquet(f"{work_dir}/corrections"))
    return found.drop("run")


@in_small_splits
def late_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed totals of the log, followed by numbered corrections for late records."""
    work = new_work_folder(spark, "corrected-totals")
    ends = log_end_offsets(spark, tables_dir)
    run_to_end(start_corrected_totals(log_stream(spark, tables_dir), tables.registry(spark, tables_dir), work, end_offsets=ends))
    return read_revisions(spark, work)
