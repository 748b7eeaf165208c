"""Moving a log to more partitions, with the positions of its consumer groups.

The new partition comes from the record key, so a key's records stay together.  Within it, records are ordered by the
clock of the partition they come from: the latest timestamp it had shown so far.  A clock never runs back, so records
of one old partition keep their order, and windows close on the new log at about the same time as on the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.key_hash import key_partition
from eventide.operators import offsets as O
from eventide.operators.prefix import running_aggregate
from eventide.plans.quality import distinct_records
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.results import write_table_once

SOURCE_COLUMNS = ["source_partition", "source_offset"]
COPIED_COLUMNS = ["key", "value", "timestamp", "partition", "offset", *SOURCE_COLUMNS]
TASK_BITS = 33  # monotonically_increasing_id holds the task above these bits and the row below


def numbered(rows: DataFrame, group: str, order: list, out: str, work_dir: str) -> DataFrame:
    """Add ``out``: each row's place in its ``group``, from 0, in the total order ``order``.

    Rows are sorted over the whole cluster by ranges, so a group may hold any share of them.  They are written to
    ``work_dir`` with their place in their range; what the ranges before hold of a group comes from one row per range and group.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged.withColumn("_id", F.monotonically_increasing_id()).write.parquet(work_dir)
    landed = rows.sparkSession.read.parquet(work_dir).withColumn("_range", F.shiftright("_id", TASK_BITS))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        landed.groupBy(group, "_range")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return landed.join(starts, [group, "_range"]).withColumn(out, F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift")


def repartitioned_log(records: DataFrame, partitions: int, work_dir: str) -> DataFrame:
    """``records``, one row per partition and offset, spread over ``partitions`` by key; records without a key by the
    partition that they come from.  Offsets count from 0 without gaps."""
    time = F.unix_micros("timestamp")
    timed = records.withColumn("_time", F.when(time >= 0, time))
    clocked = running_aggregate(timed, ["partition"], "offset", "_time", "max", "_clock", include_current=True)
    by_source = F.pmod("partition", F.lit(partitions))
    moved = clocked.select(
        "key",
        "value",
        "timestamp",
        F.coalesce(key_partition(F.col("key"), partitions), by_source).cast("int").alias("partition"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "_clock",
    )
    order = [F.col("_clock").asc_nulls_first(), *map(F.col, SOURCE_COLUMNS)]
    return numbered(moved, "partition", order, "offset", work_dir).select(*COPIED_COLUMNS)


def carried_positions(copied: DataFrame, commits: DataFrame, partitions: int) -> DataFrame:
    """``group_id, partition, committed_offset``: where each group goes on in each partition of the copied log.

    That is its first record which the group had not read, or the partition's end.  Records behind it that the group
    had read from another partition are read again.  Commits are merged with the records from the highest old offset
    down, so one running pass gives the first unread place at or above every commit.
    """
    latest = O.latest_commits(O.distinct_commits(commits))
    first = copied.groupBy("source_partition").agg(F.min("source_offset").alias("first_offset"))
    listed = first.agg(F.collect_list(F.struct("source_partition", "first_offset"))).scalar()  # one small array
    groups = commits.select("group_id").distinct()
    every = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition")
    asked = (
        groups.select("group_id", F.inline(listed))
        .join(latest.withColumnRenamed("partition", "source_partition"), ["group_id", "source_partition"], "left")
        .select("group_id", "source_partition", every, F.coalesce("committed_offset", "first_offset").alias("source_offset"))
    )
    merged = copied.select(*SOURCE_COLUMNS, "partition", (-F.col("offset")).alias("_place")).unionByName(asked, True)
    merged = merged.withColumn("_down", -F.col("source_offset")).withColumn("_asks", F.col("group_id").isNotNull())
    reached = running_aggregate(
        merged, ["source_partition", "partition"], "_down", "_place", "max", "_reached",
        include_current=True, tiebreak_cols=("_asks", "group_id"),
    )
    unread = reached.where("_asks").groupBy("group_id", "partition").agg((-F.max("_reached")).alias("_unread"))
    ends = copied.groupBy("partition").agg(F.count(F.lit(1)).alias("_end"))
    return (
        groups.select("group_id", every)
        .join(unread, ["group_id", "partition"], "left")
        .join(ends, "partition", "left")
        .select("group_id", "partition", F.coalesce("_unread", "_end", F.lit(0)).cast("long").alias("committed_offset"))
    )


def repartition_log_job(
    spark: SparkSession, tables_dir: str, partitions: int | None = None, to_dir: str | None = None
) -> DataFrame:
    """Copy the log to ``partitions`` partitions, by default twice as many as now; returns the copied records.

    They are written to ``to_dir/records``, the groups' new positions to ``to_dir/positions``.
    """
    records = tables.log_records(spark, tables_dir)
    if partitions is None:
        partitions = 2 * ((records.agg(F.max("partition")).first()[0] or 0) + 1)
    to_dir = to_dir or new_work_folder(spark, "repartitioned-log")
    copied = repartitioned_log(distinct_records(records), partitions, new_work_folder(spark, "sorted-log"))
    write_table_once(copied, f"{to_dir}/records", ["partition", "offset"])
    copied = spark.read.parquet(f"{to_dir}/records")
    write_table_once(carried_positions(copied, tables.commits(spark, tables_dir), partitions), f"{to_dir}/positions", ["group_id", "partition"])
    return copied
