"""The log partition of a record key, by the hash that log producers use.

This module imports only numpy, pandas and Spark and is shipped to executors by value.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
WORD = 0xFFFFFFFF


def murmur2(data: bytes) -> int:
    """32-bit MurmurHash2 without its top bit."""

    def mixed(x: int, shift: int) -> int:
        return (x ^ x >> shift) * MULTIPLIER & WORD

    h, whole = SEED ^ len(data), len(data) & ~3
    for at in range(0, whole, 4):
        word = int.from_bytes(data[at : at + 4], "little") * MULTIPLIER & WORD
        h = h * MULTIPLIER & WORD ^ mixed(word, 24)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * MULTIPLIER & WORD
    h = mixed(h, 13)
    return (h ^ h >> 15) & 0x7FFFFFFF


def key_partition(key: Column, partitions: int) -> Column:
    """The partition, 0 to ``partitions - 1``, of a text key; null for a null key."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        found = {k: murmur2(k.encode()) % partitions for k in keys.dropna().unique()}
        return keys.map(found).astype("Int32")

    return place(key)
