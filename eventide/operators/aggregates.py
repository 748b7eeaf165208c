"""Totals per key and window.

``sum`` of 32-bit floats is taken in double precision (partial aggregation
before the shuffle absorbs hot keys).  Two exact variants exist for when
the last bits matter:

* :func:`decimal_totals` rounds each value to cents and adds decimals, so
  the result is the same under any order or partitioning;
* :func:`float32_fold_totals` repeats a 32-bit float accumulator's addition
  in a fixed record order, bit for bit.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.fold_kernel import float32_add, fold_sorted_batches
from eventide.operators.prefix import running_aggregate

WINDOW_KEYS = ["key", "window_start", "window_end"]


def sum_by_key(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """``key, *extra_keys, total_value``: double sum of ``business_value``.

    Records with a null key are left out, as grouping on the record key
    implies.
    """
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("key", *extra_keys)
        .agg(F.sum(F.col("business_value").cast("double")).alias("total_value"))
    )


def window_totals(windowed: DataFrame, *group_keys: str) -> DataFrame:
    """``group_keys..., key, window_start, window_end, total_value``."""
    return windowed.groupBy(*group_keys, *WINDOW_KEYS).agg(
        F.sum(F.col("business_value").cast("double")).alias("total_value")
    )


def decimal_totals(windowed: DataFrame, scale: int = 2, precision: int = 18) -> DataFrame:
    """Totals in ``DECIMAL(precision, scale)``: each 32-bit value is rounded
    from its exact binary value to ``scale`` places, halves away from zero,
    and the rounded values are added exactly."""
    # float -> double is exact; double -> decimal rounds half up from the
    # double's exact digits.
    cents = F.col("business_value").cast("double").cast(T.DecimalType(38, scale))
    return windowed.groupBy(*WINDOW_KEYS).agg(
        F.sum(cents).cast(T.DecimalType(precision, scale)).alias("total_value")
    )


# A (key, window) group with more rows than this is ranked in offset chunks.
HOT_GROUP_ROWS = 1 << 20


def running_totals(
    windowed: DataFrame, hot_group_rows: int = HOT_GROUP_ROWS, group_sizes: DataFrame | None = None
) -> DataFrame:
    """Running total of each key and window in (partition, offset) order.

    One row per input row with ``running_total``: the sum over rows of the
    same key and window at or before it.  Ordinary groups take one sorted
    window pass.  Groups above ``hot_group_rows`` are cut into
    ``(partition, offset chunk)`` pieces and combined with a running sum
    over the pieces, so a single hot key never lands in one task.

    ``group_sizes`` (``key, window_start, _rows``) may give an upper bound of
    each group's size from a cheaper source; the result is exact either way.
    The hot-group list is small; the join is left to AQE, which broadcasts it
    once its measured size allows.
    """
    keys = ["key", "window_start"]
    value = F.col("business_value").cast("double")
    if group_sizes is None:
        group_sizes = windowed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = group_sizes.where(F.col("_rows") > hot_group_rows).select(*keys, F.lit(True).alias("_hot"))
    tagged = windowed.join(hot, keys, "left")
    plain = tagged.where(F.col("_hot").isNull()).drop("_hot")
    w = Window.partitionBy(*keys).orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = plain.withColumn("running_total", F.sum(value).over(w))
    split = tagged.where(F.col("_hot").isNotNull()).drop("_hot").withColumn("_value", value)
    split = running_aggregate(
        split,
        keys,
        "offset",
        "_value",
        "sum",
        "running_total",
        include_current=True,
        leading_cols=("partition",),
    ).drop("_value")
    return plain.unionByName(split)


FOLD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_value", T.FloatType()),
    ]
)


def ordered_fold(
    windowed: DataFrame,
    initial,
    step,
    result_type: T.DataType = T.FloatType(),
    value_dtype=None,
) -> DataFrame:
    """A custom aggregate made of an initial value and an adder, applied to
    each key and window's ``business_value`` in ascending (partition,
    offset) order: ``key, window_start, window_end, total_value``.

    ``step(acc, x)`` must work element-wise on numpy arrays.  Rows are
    shuffled by (key, window) and sorted inside each task; the fold streams
    over the sorted rows in Arrow batches, carrying the open group from one
    batch to the next, so no group is ever held in memory.
    """
    dtype = value_dtype or (np.float32 if isinstance(result_type, T.FloatType) else np.float64)
    schema = T.StructType(FOLD_SCHEMA.fields[:3] + [T.StructField("total_value", result_type)])
    rows = windowed.select("key", "window_start", "window_end", "partition", "offset", "business_value")
    rows = rows.repartition("key", "window_start").sortWithinPartitions("key", "window_start", "partition", "offset")
    fold = functools.partial(fold_sorted_batches, initial=dtype(initial), step=step, dtype=dtype)
    return rows.mapInPandas(fold, schema)


def float32_fold_totals(windowed: DataFrame) -> DataFrame:
    """Per key and window: start from 0 and add each value in ascending
    (partition, offset) order, rounding to the nearest 32-bit float after
    every addition (ties to even), as a 32-bit float accumulator does.
    """
    return ordered_fold(windowed, 0.0, float32_add, T.FloatType())
