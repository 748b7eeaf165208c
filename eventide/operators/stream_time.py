"""Per-partition stream time and per-record lateness.

Stream time is kept per log partition: walking a partition's accepted
records in offset order, it is the largest event time seen so far.  A
record is late when the window it belongs to ended at or before the
stream time of the records before it; an out-of-order record whose window
is still open is kept.  Rejected records never move stream time, so only
accepted messages come in here.

The walk is computed without putting a partition in one task: offsets are
cut into chunks (see :mod:`eventide.operators.prefix`), each chunk takes a
running maximum inside itself, and the maxima of earlier chunks come from a
small per-chunk table.  The same shuffle also removes copies of a record
(rows repeating a partition and offset), so one exchange does both jobs.

The closing time of a log is the smallest final stream time over the
partitions that have accepted records; a window is closed once its end is
at or before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import after, window_end, window_start
from eventide.operators.prefix import DEFAULT_CHUNK_SIZE, chunk_of


@dataclass
class StreamTimes:
    """Accepted records with stream time, plus each partition's final one.

    ``records``: the input columns, one row per (partition, offset), with
    ``prev_stream_time`` (stream time before the record; null for the first
    accepted record of a partition) and ``stream_time`` (after it).
    ``partitions``: ``partition, final_stream_time``, one row per partition
    with accepted records.
    """

    records: DataFrame
    partitions: DataFrame

    def closing_time(self) -> Column:
        """Scalar subquery: the smallest final stream time over partitions."""
        return self.partitions.agg(F.min("final_stream_time")).scalar()


def assign_stream_time(
    messages: DataFrame,
    *,
    initial: DataFrame | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> StreamTimes:
    """Remove copies and attach per-partition stream time to each message.

    ``messages`` needs ``partition``, ``offset`` and ``event_time``.
    ``initial`` optionally carries ``partition, stream_time`` from earlier
    runs over lower offsets of the same log (incremental processing).
    """
    c = F.col
    chunked = messages.withColumn("_chunk", chunk_of(c("offset"), chunk_size))
    x = chunked.repartition("partition", "_chunk")

    # Per-chunk maxima straight from the unshuffled rows: partial aggregation
    # leaves one row per chunk and task to shuffle.
    per_chunk = chunked.groupBy("partition", "_chunk").agg(F.max("event_time").alias("_chunk_max"))
    if initial is not None:
        carried = initial.select(
            c("partition").cast("int").alias("partition"),
            F.lit(-1).cast("bigint").alias("_chunk"),
            c("stream_time").alias("_chunk_max"),
        ).where(c("_chunk_max").isNotNull())
        per_chunk = per_chunk.unionByName(carried)
    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select("partition", "_chunk", F.max("_chunk_max").over(earlier).alias("_prior"))

    in_chunk = Window.partitionBy("partition", "_chunk").orderBy("offset")
    x = x.select(
        "*",
        F.lag("offset").over(in_chunk).alias("_prev_offset"),
        F.max("event_time").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_within"),
    )
    x = x.where(c("_prev_offset").isNull() | (c("_prev_offset") != c("offset")))
    out = x.join(prior, ["partition", "_chunk"], "left")
    out = out.withColumn("prev_stream_time", F.greatest(c("_prior"), c("_within")))
    out = out.withColumn("stream_time", F.greatest(c("prev_stream_time"), c("event_time")))
    out = out.drop("_chunk", "_prev_offset", "_within", "_prior")

    partitions = per_chunk.groupBy("partition").agg(F.max("_chunk_max").alias("final_stream_time"))
    return StreamTimes(out, partitions)


def mark_late(records: DataFrame, window, grace="0 seconds") -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``is_late`` for a window size.  A record is late
    when its window ended at least ``grace`` before the stream time."""
    c = F.col
    start = window_start(c("event_time"), window)
    out = records.withColumn("window_start", start).withColumn("window_end", window_end(c("window_start"), window))
    late = c("prev_stream_time").isNotNull() & (after(c("window_end"), grace) <= c("prev_stream_time"))
    return out.withColumn("is_late", late)
