"""Incremental processing of a growing log: each run takes only the offsets
above those already processed, carries per-partition stream time and the
totals of still-open windows forward, and appends the windows that closed.

State lives in a folder of run-numbered sub-folders:

``commits/run=<n>``       the commit record of run n, written last
``run=<n>/bounds``        per partition: last offset taken by run n
``run=<n>/progress``      per partition: last processed offset, stream time
``run=<n>/merged``        all windows of run n: open ones carried plus new totals
``run=<n>/open``          totals of windows still open after run n
``run=<n>/classified``    the run's classified records (frozen input)

A run first freezes its input (the offset bounds and its classified
records), then derives everything from that, writing each folder once.  A
run that stopped part-way is simply repeated under the same number: the
committed folders are reused, the rest are written, and nothing is
appended twice.  The same engine serves batch runs and Structured
Streaming (``foreachBatch``, where the run number is the batch id).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import aggregates as A
from eventide.operators.joins import broadcast_if_small
from eventide.plans.replay import LAND_PARQUET, Replay
from eventide.schemas import DEFAULT_WINDOW, WINDOW_TOTAL_COLUMNS
from eventide.sources.files import commit_run, is_committed, list_committed_runs, path_exists, write_once

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("stream_time", T.TimestampType()),
    ]
)
OPEN_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)
MERGED_SCHEMA = T.StructType(OPEN_SCHEMA.fields + [T.StructField("touched", T.BooleanType())])
# Progress holds one row per log partition.
PROGRESS_BROADCAST_ROWS = 1_000_000


@dataclass
class RunResult:
    """What one run produced (all lazily readable DataFrames)."""

    run: int
    closed: DataFrame
    changed: DataFrame
    rejected: DataFrame
    accepted: DataFrame
    progress: DataFrame
    skipped: bool = False
    paths: dict = field(default_factory=dict)


class IncrementalWindowTotals:
    """Windowed totals over a growing log, one run at a time.

    ``state_dir`` keeps progress and open windows; ``output_dir`` receives
    the closed totals of each run as ``run=<n>`` folders.  With
    ``end_offsets(partition, end_offset)`` nothing closes while a listed log
    partition without accepted records has not been read up to its end, which
    makes results the same however the log is split into runs.  Without it
    the partitions seen so far count.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        output_dir: str,
        *,
        window=DEFAULT_WINDOW,
        end_offsets: DataFrame | None = None,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.output_dir = output_dir.rstrip("/")
        self.window = window
        self.end_offsets = end_offsets

    # ---- state -------------------------------------------------------
    def _run_dir(self, run: int) -> str:
        return f"{self.state_dir}/run={run}"

    def committed_runs(self) -> list[int]:
        """All committed run numbers (lists the commit folder)."""
        return list_committed_runs(self.spark, f"{self.state_dir}/commits")

    def is_run_committed(self, run: int) -> bool:
        return is_committed(self.spark, f"{self.state_dir}/commits/run={run}")

    def previous_run(self, run: int) -> int | None:
        """The latest committed run before ``run``.  Runs are usually
        consecutive (micro-batch ids), so ``run - 1`` is checked directly and
        the commit folder is only listed when that fails."""
        if run > 0 and self.is_run_committed(run - 1):
            return run - 1
        earlier = [r for r in self.committed_runs() if r < run]
        return earlier[-1] if earlier else None

    def progress(self, run: int | None) -> DataFrame:
        if run is None:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self._run_dir(run)}/progress")

    def open_windows(self, run: int | None) -> DataFrame:
        if run is None:
            return self.spark.createDataFrame([], OPEN_SCHEMA).withColumn("_touched", F.lit(None).cast("boolean"))
        df = self.spark.read.schema(OPEN_SCHEMA).parquet(f"{self._run_dir(run)}/open")
        return df.withColumn("_touched", F.lit(None).cast("boolean"))

    # ---- one run -----------------------------------------------------
    def run(self, records: DataFrame, registry: DataFrame, run: int | None = None) -> RunResult:
        """Process the records of ``records`` above the processed offsets."""
        if run is None:
            runs = self.committed_runs()
            run = runs[-1] + 1 if runs else 0
        run_dir = self._run_dir(run)
        prev = self.previous_run(run)
        prev_progress = self.progress(prev)
        done = self.is_run_committed(run)

        # 1. Freeze the run's input: offsets above the processed ones.
        progress_b = broadcast_if_small(
            prev_progress.select("partition", F.col("last_offset").alias("_done")), PROGRESS_BROADCAST_ROWS
        )
        fresh = records.join(progress_b, "partition", "left").where(
            F.col("_done").isNull() | (F.col("offset") > F.col("_done"))
        ).drop("_done")
        classified_dir = f"{run_dir}/classified"
        rp = Replay(
            fresh,
            registry,
            self.window,
            initial_stream_time=prev_progress.select("partition", "stream_time"),
            land=LAND_PARQUET,
            work_dir=classified_dir,
        )

        # 2. New progress: last offset and stream time per partition.
        seen = rp.landed.groupBy("partition").agg(F.max("offset").alias("_last"))
        streams = rp.stream_times.partitions
        progress = (
            prev_progress.join(seen, "partition", "full")
            .join(streams, "partition", "full")
            .select(
                "partition",
                F.greatest("last_offset", "_last").alias("last_offset"),
                F.greatest("stream_time", "final_stream_time").alias("stream_time"),
            )
        )
        progress_dir = f"{run_dir}/progress"
        write_once(progress, progress_dir, lambda w: w.parquet(progress_dir), ["partition"])
        progress = self.spark.read.schema(PROGRESS_SCHEMA).parquet(progress_dir)

        # 3. Merge this run's kept totals into the open windows, once.
        new_totals = A.window_totals(rp.kept).select(*WINDOW_TOTAL_COLUMNS)
        merged = (
            self.open_windows(prev)
            .unionByName(new_totals.withColumn("_touched", F.lit(True)))
            .groupBy("key", "window_start", "window_end")
            .agg(F.sum("total_value").alias("total_value"), F.max("_touched").alias("touched"))
        )
        merged_dir = f"{run_dir}/merged"
        write_once(merged, merged_dir, lambda w: w.parquet(merged_dir), ["key", "window_start"])
        merged = self.spark.read.schema(MERGED_SCHEMA).parquet(merged_dir)

        closing = self._closing_time(progress)
        is_closed = F.coalesce(F.col("window_end") <= closing, F.lit(False))
        open_dir = f"{run_dir}/open"
        write_once(merged.where(~is_closed).select(*WINDOW_TOTAL_COLUMNS), open_dir, lambda w: w.parquet(open_dir), ["key", "window_start"])
        closed_dir = f"{self.output_dir}/run={run}"
        closed = merged.where(is_closed).select(*WINDOW_TOTAL_COLUMNS)
        write_once(closed, closed_dir, lambda w: w.parquet(closed_dir), ["key", "window_start"])

        # 4. Commit the run.
        commit_run(self.spark, f"{self.state_dir}/commits", run)
        # Windows whose total changed in this run, or that closed in it.
        changed = merged.where(F.coalesce(F.col("touched"), F.lit(False)) | is_closed).select(
            *WINDOW_TOTAL_COLUMNS, is_closed.alias("is_closed")
        )
        return RunResult(
            run=run,
            closed=self.spark.read.schema(OPEN_SCHEMA).parquet(closed_dir),
            changed=changed,
            rejected=rp.rejected,
            accepted=rp.accepted,
            progress=progress,
            skipped=done,
            paths={"closed": closed_dir, "classified": classified_dir, "progress": progress_dir},
        )

    def _closing_time(self, progress: DataFrame):
        if self.end_offsets is None:
            return progress.agg(F.min("stream_time")).scalar()
        unread = F.coalesce(F.col("last_offset") < F.col("end_offset"), F.lit(True))
        waiting = F.col("stream_time").isNull() & F.col("end_offset").isNotNull() & unread
        known = progress.join(self.end_offsets, "partition", "full")
        return known.agg(F.when(~F.coalesce(F.max(waiting), F.lit(False)), F.min("stream_time"))).scalar()

    # ---- results -----------------------------------------------------
    def results(self) -> DataFrame:
        """Every closed total appended so far (one row per key and window)."""
        if not path_exists(self.spark, self.output_dir):
            return self.spark.createDataFrame([], OPEN_SCHEMA)
        return self.spark.read.schema(OPEN_SCHEMA).parquet(self.output_dir).select(*WINDOW_TOTAL_COLUMNS)
