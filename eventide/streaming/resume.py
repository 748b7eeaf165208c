"""Going on where a consumer group stopped, although the state it had is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.offsets import latest_commits
from eventide.operators.validate import classify_records
from eventide.plans.consumers import DEFAULT_GROUP
from eventide.schemas import COMMITS_SCHEMA, DEFAULT_WINDOW
from eventide.session import in_small_splits, new_work_folder
from eventide.sources import results as R
from eventide.sources import tables
from eventide.streaming import state
from eventide.streaming.jobs import last_offsets, log_end_offsets, log_stream, read_results, run_to_end, start_stateful_batches


def closed_before(records: DataFrame, registry: DataFrame, commits: DataFrame):
    """The time up to which windows were closed by the records below ``commits(partition, committed_offset)``.

    Null while a partition had neither given an accepted record nor been read to its end.
    """
    seen = F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False))
    rows = records.join(commits, "partition", "left").withColumn("seen", seen)
    accepted = classify_records(rows.where("seen"), registry).where(F.col("reject_reason").isNull())
    stream_times = accepted.groupBy("partition").agg(F.max("event_time").alias("stream_time"))
    partitions = rows.groupBy("partition").agg(F.max(~F.col("seen")).alias("has_more")).join(stream_times, "partition", "left")
    waiting = F.max(F.col("stream_time").isNull() & F.col("has_more"))
    return partitions.agg(F.when(~waiting, F.min("stream_time"))).first()[0]


def resume_totals(
    records: DataFrame,
    stream: DataFrame,
    registry: DataFrame,
    commits: DataFrame,
    work_dir: str,
    *,
    group_id: str = DEFAULT_GROUP,
    window=DEFAULT_WINDOW,
    end_offsets: DataFrame | None = None,
) -> None:
    """Publish the closed totals that a consumer group had not published when it last committed.

    ``records`` and ``stream`` are the same log.  The stream is read from its start, as windows that were open hold
    records from before the stop; totals that were out by then are left out.  They go to ``work_dir/results``, and the
    group's new offsets then to ``work_dir/commits``, in the form of the commit table.  Calling this again with the same
    ``work_dir`` adds only what is new.
    """
    own = latest_commits(commits.where(F.col("group_id") == group_id)).drop("group_id")
    published = closed_before(records, registry, own)

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = state.total_rows(batch, window)
        if published is not None:
            closed = closed.where(F.col("window_end") > F.lit(published))
        R.write_table_once(closed, f"{work_dir}/results/run={batch_id}", ["key", "window_start"])

    outcomes = state.window_outcomes(stream, registry, window=window, end_offsets=last_offsets(end_offsets))
    query = start_stateful_batches(outcomes, f"{work_dir}/checkpoint", handle, {"availableNow": True})
    run_to_end(query)
    reached = state.read_positions(stream.sparkSession, f"{work_dir}/checkpoint").select(
        F.lit(group_id).alias("group_id"),
        "partition",
        (F.col("last_offset") + 1).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit("").alias("commit_metadata"),
    )
    reached.select(*COMMITS_SCHEMA.fieldNames()).write.mode("append").parquet(f"{work_dir}/commits")


@in_small_splits
def resume_totals_job(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """The closed totals that a consumer group still has to publish after a stop."""
    work = new_work_folder(spark, "resumed-totals")
    resume_totals(
        tables.log_records(spark, tables_dir),
        log_stream(spark, tables_dir),
        tables.registry(spark, tables_dir),
        tables.commits(spark, tables_dir),
        work,
        group_id=group_id,
        end_offsets=log_end_offsets(spark, tables_dir),
    )
    return read_results(spark, work)
