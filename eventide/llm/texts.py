"""Vectorised word splitting shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python a thousand at a time.  Rows hold whole texts, and an executor
    holds several batches at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Whole texts (null as empty) in slices of about ``limit`` bytes, each with its first row number.
    A longer text is a slice of its own."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8"))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and for each text where its words start (and the end)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.ascii_lower(trimmed) if lower else trimmed)
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype("i8")
    counts[pc.equal(trimmed, "").to_numpy(zero_copy_only=False)] = 0
    flat = words.flatten()
    return flat.filter(pc.not_equal(flat, "")), np.concatenate([[0], np.cumsum(counts)])
