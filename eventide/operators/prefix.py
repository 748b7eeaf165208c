"""Running (prefix) aggregates over very long ordered sequences.

A plain ``Window.partitionBy(p).orderBy(o)`` sends every row of ``p`` to
one task.  For a log partition or a hot group that may hold a third of all
rows, that task would not finish.  The sequence is therefore cut into
chunks of consecutive order values (``order div chunk_size``):

1. one shuffle on ``(group, chunk)``; every chunk is at most
   ``chunk_size`` order values, however skewed the groups are;
2. a per-chunk aggregate, partially aggregated before its (small) shuffle;
3. a running aggregate over earlier chunks on the small per-chunk table;
4. a running aggregate inside each chunk, combined with step 3.

Only associative aggregates (max, sum, count) are supported; the result
equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per chunk.  At 10^11 rows this gives about 4 * 10^5 chunks,
# a per-chunk table of a few MB, and at most 2^18 rows per window sort.
DEFAULT_CHUNK_SIZE = 1 << 18

_COMBINE = {
    "max": lambda a, b: F.greatest(a, b),
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
}
_AGG = {"max": F.max, "sum": F.sum}


def chunk_of(order: Column, chunk_size: int) -> Column:
    """Chunk number of an integer order value (``order div chunk_size``).

    ``chunk_size`` is a power of two, so this is an exact arithmetic shift.
    """
    bits = chunk_size.bit_length() - 1
    if chunk_size <= 0 or chunk_size != 1 << bits:
        raise ValueError("chunk_size must be a positive power of two")
    return F.shiftright(order.cast("bigint"), bits)


def running_aggregate(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    func: str,
    out_col: str,
    *,
    include_current: bool,
    tiebreak_cols: tuple[str, ...] = (),
    leading_cols: tuple[str, ...] = (),
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add ``out_col`` = ``func(value_col)`` over rows of the same group that
    come before (and, if ``include_current``, at) each row in
    ``(*leading_cols, order_col, *tiebreak_cols)`` order.  Rows with equal
    order keys must be told apart by the tiebreak columns.  Chunks are
    ``(*leading_cols, order_col div chunk_size)``.

    ``max`` gives null when no row precedes; ``sum`` gives 0.
    """
    agg = _AGG[func]
    combine = _COMBINE[func]
    chunk = "_chunk"
    chunk_keys = list(leading_cols) + [chunk]
    keys = list(group_cols) + chunk_keys
    chunked = df.withColumn(chunk, chunk_of(F.col(order_col), chunk_size))
    x = chunked.repartition(*keys)

    # Per-chunk aggregates from the unshuffled rows, so partial aggregation
    # shrinks what is shuffled for them to one row per chunk and task.
    per_chunk = chunked.groupBy(*keys).agg(agg(value_col).alias("_chunk_value"))
    earlier_chunks = (
        Window.partitionBy(*group_cols).orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = per_chunk.select(*keys, agg("_chunk_value").over(earlier_chunks).alias("_prior"))

    upper = Window.currentRow if include_current else -1
    within = (
        Window.partitionBy(*keys)
        .orderBy(order_col, *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    x = x.withColumn("_within", agg(value_col).over(within))
    # Group keys may be null; a null key is a group of its own, so match nulls.
    renamed = [f"_prior_key{i}" for i in range(len(keys))]
    prior = prior.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_prior")
    cond = [x[k].eqNullSafe(prior[r]) for k, r in zip(keys, renamed)]
    out = x.join(prior, cond, "left").withColumn(out_col, combine(F.col("_prior"), F.col("_within")))
    return out.drop(chunk, "_prior", "_within", *renamed)
