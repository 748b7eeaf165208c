"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows.

    The count runs on the (small, dimension-like) table before the join is
    planned.  Beyond the bound the plain DataFrame is returned, so Spark
    plans a shuffle join (and AQE may still broadcast it after measuring
    the real size at run time).  Streaming DataFrames are returned as is.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
