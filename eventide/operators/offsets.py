"""Consumer-group offsets: latest commits, resets and unread records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import millis_between
from eventide.operators.joins import broadcast_if_small
from eventide.operators.prefix import chunk_of, running_aggregate
from eventide.session import new_work_folder

# Latest commits hold one row per group and partition; broadcast below this.
COMMITS_BROADCAST_ROWS = 1_000_000

# Offsets per chunk in which records meet the commits that cover them.
LATENCY_CHUNK_SIZE = 1 << 14
# Waiting times are counted in steps of about a second.
LATENCY_STEP_MS = 1 << 10


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Repeated commit rows count once."""
    return commits.dropDuplicates()


def latest_commits(commits: DataFrame) -> DataFrame:
    """``group_id, partition, committed_offset``: per group and partition the
    commit with the largest ``committed_at``, ties to the larger offset (a
    later reset to a smaller offset wins)."""
    latest = commits.groupBy("group_id", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    )
    return latest.select("group_id", "partition", F.col("_latest.committed_offset").alias("committed_offset"))


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits whose offset is smaller than the group's previous commit in
    the same partition (ordered by time, then offset)."""
    w = Window.partitionBy("group_id", "partition").orderBy("committed_at", "committed_offset")
    ordered = distinct_commits(commits).withColumn("previous_offset", F.lag("committed_offset").over(w))
    return ordered.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id", "partition", "committed_at", "previous_offset", "committed_offset"
    )


def unread_records(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Records at or above a group's latest committed offset in their
    partition, or all records of partitions it never committed in.
    ``latest`` holds one group's ``partition, committed_offset``."""
    lat = broadcast_if_small(latest.select("partition", "committed_offset"), COMMITS_BROADCAST_ROWS)
    out = records.join(lat, "partition", "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return out.where(keep).drop("committed_offset")


def consumer_lag(record_offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and log partition: latest committed offset, end
    offset and the number of records still unread.

    ``record_offsets`` holds one row per distinct ``partition, offset``.
    The count of records below each commit comes from one running count
    over records and commits merged in offset order (commits first on
    ties), chunked so no partition lands in a single task.
    """
    per_partition = record_offsets.groupBy("partition").agg(
        F.count(F.lit(1)).alias("_records"), (F.max("offset") + 1).alias("end_offset")
    )
    latest = latest_commits(distinct_commits(commits))
    merged = record_offsets.select(
        "partition",
        "offset",
        F.lit(1).alias("_is_record"),
        F.lit(1).alias("_tie"),
        F.lit(None).cast("string").alias("group_id"),
    ).unionByName(
        latest.select(
            "partition",
            F.col("committed_offset").alias("offset"),
            F.lit(0).alias("_is_record"),
            F.lit(0).alias("_tie"),
            "group_id",
        )
    )
    counted = running_aggregate(
        merged,
        ["partition"],
        "offset",
        "_is_record",
        "sum",
        "_below",
        include_current=True,
        tiebreak_cols=("_tie", "group_id"),
    )
    below = counted.where(F.col("_is_record") == 0).select(
        "group_id", "partition", F.col("offset").alias("committed_offset"), "_below"
    )
    # Every group gets a row for every log partition: the partition list is
    # a scalar subquery (one small array), exploded per group.
    partitions = per_partition.agg(F.sort_array(F.collect_list("partition"))).scalar()
    groups = distinct_commits(commits).select("group_id").distinct()
    pairs = groups.select("group_id", F.explode(partitions).alias("partition"))
    out = pairs.join(below, ["group_id", "partition"], "left").join(per_partition, "partition", "left")
    lag = F.when(F.col("committed_offset").isNull(), F.col("_records")).otherwise(
        F.col("_records") - F.col("_below")
    )
    return out.select(
        "group_id",
        "partition",
        "committed_offset",
        "end_offset",
        lag.cast("bigint").alias("lag"),
    )


def commit_latency(records: DataFrame, commits: DataFrame, chunk_size: int = LATENCY_CHUNK_SIZE) -> DataFrame:
    """Per consumer group and log partition: how long records waited from their timestamp until the group's
    first commit past them, on average, for 95% of them and at most, in milliseconds.

    ``records`` holds ``partition, offset, timestamp``; repeated rows are one record, and those with a null timestamp
    or one before 1970 are left out.  A commit that moves a group further than ever before is the first to cover the
    offsets in between.  These stretches are cut at chunks of offsets, so records find them by an equality join.

    Records are never sent for ranking.  They are counted in steps of waiting time first; this small table tells in
    which step the 95% are reached, and only the waiting times of that step are looked at one by one.
    """
    ends = records.groupBy("partition").agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))
    by_time = Window.partitionBy("group_id", "partition").orderBy("committed_at", "committed_offset")
    before = F.max("committed_offset").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    covered = (
        distinct_commits(commits)
        .withColumn("reached_offset", F.coalesce(before, F.lit(0)))
        .join(ends, "partition")
        .withColumn("from_offset", F.greatest("reached_offset", "first_offset"))
        .withColumn("to_offset", F.least("committed_offset", "end_offset"))
        .where("from_offset < to_offset")
        .select("group_id", "partition", "from_offset", "to_offset", "committed_at")
    )
    # The whole partition is one more stretch, of no group and no commit, in which all its records are counted.
    whole = ends.selectExpr(
        "CAST(NULL AS STRING) AS group_id",
        "partition",
        "first_offset AS from_offset",
        "end_offset AS to_offset",
        "CAST(NULL AS TIMESTAMP) AS committed_at",
    )
    # One shuffle and sort removes repeated rows and brings records to the stretches of their chunk.  A hash table of
    # the rows would take more memory in each task.
    in_chunk = Window.partitionBy("partition", "chunk").orderBy("offset", "timestamp")
    placed = (
        records.where(F.unix_micros("timestamp") >= 0)
        .select("partition", "offset", "timestamp", chunk_of(F.col("offset"), chunk_size).alias("chunk"))
        .repartition("partition", "chunk")
        .select("*", F.lag("offset").over(in_chunk).alias("last_offset"), F.lag("timestamp").over(in_chunk).alias("last_time"))
        .where("last_offset IS NULL OR last_offset != offset OR last_time != timestamp")
        .drop("last_offset", "last_time")
    )

    def waits(stretches: DataFrame) -> DataFrame:
        chunks = F.sequence(*(chunk_of(F.col(c), chunk_size) for c in ("from_offset", "to_offset")))
        return (
            placed.join(stretches.withColumn("chunk", F.explode(chunks)), ["partition", "chunk"])
            .where("offset >= from_offset AND offset < to_offset")
            .withColumn("latency_ms", millis_between(F.col("committed_at"), F.col("timestamp")))
            .withColumn("step", chunk_of(F.col("latency_ms"), LATENCY_STEP_MS))
        )

    pair = ["group_id", "partition"]
    steps = waits(covered.unionByName(whole)).groupBy(*pair, "step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latency_ms").alias("waited_ms"), F.max("latency_ms").alias("most_ms")
    )
    # Kept as a table, since what follows reads it several times.
    folder = new_work_folder(records.sparkSession, "latency-steps")
    steps.write.parquet(folder)
    steps = records.sparkSession.read.schema(steps.schema).parquet(folder)
    counted = steps.where("group_id IS NULL AND step IS NULL").select("partition", F.col("n").alias("records"))
    steps = steps.where("group_id IS NOT NULL")
    totals = steps.groupBy(*pair).agg(
        F.sum("n").alias("committed_records"),
        (F.sum("waited_ms") / F.sum("n")).alias("avg_latency_ms"),
        F.max("most_ms").alias("max_latency_ms"),
    )
    enough = F.col("reached") * 100 >= F.col("committed_records") * 95
    reached = running_aggregate(steps.select(*pair, "step", "n"), pair, "step", "n", "sum", "reached", include_current=True)
    last_steps = (
        reached.join(totals, pair)
        .where(enough)
        .groupBy(*pair, "committed_records")
        .agg(F.min("step").alias("last_step"), F.min(F.col("reached") - F.col("n")).alias("earlier"))
    )
    so_far = F.sum("n").over(Window.partitionBy(*pair).orderBy("latency_ms"))
    most = (
        waits(covered.join(last_steps, pair))
        .where("step = last_step")
        .groupBy(*pair, "committed_records", "earlier", "latency_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reached", F.col("earlier") + so_far)
        .where(enough)
        .groupBy(*pair)
        .agg(F.min("latency_ms").alias("p95_latency_ms"))
    )
    # Every group gets a row for every log partition; the partition list is one small array.
    listed = ends.agg(F.collect_list("partition")).scalar()
    pairs = commits.select("group_id").distinct().select("group_id", F.explode(listed).alias("partition"))
    committed = F.coalesce("committed_records", F.lit(0))
    return (
        pairs.join(counted, "partition", "left")
        .join(totals, pair, "left")
        .join(most, pair, "left")
        .select(
            *pair,
            committed.alias("committed_records"),
            (F.coalesce("records", F.lit(0)) - committed).alias("uncommitted_records"),
            "avg_latency_ms",
            "p95_latency_ms",
            "max_latency_ms",
        )
    )
