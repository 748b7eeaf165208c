"""The chunked running aggregate equals a plain window, whatever the chunk
size, including null group keys and tie-broken order values."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.prefix import chunk_of, running_aggregate


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for i in range(300):
        group = None if i % 11 == 0 else f"g{i % 3}"
        data.append((group, (i * 37) % 101, i % 2, float((i * 7919) % 97) - 40.0))
    return spark.createDataFrame(data, "grp string, pos long, tie int, v double")


@pytest.mark.parametrize("func", ["sum", "max"])
@pytest.mark.parametrize("chunk_size", [1, 4, 64, 1 << 18])
@pytest.mark.parametrize("include_current", [True, False])
def test_matches_plain_window(rows, func, chunk_size, include_current):
    upper = Window.currentRow if include_current else -1
    w = Window.partitionBy("grp").orderBy("pos", "tie", "v").rowsBetween(Window.unboundedPreceding, upper)
    agg = F.sum if func == "sum" else F.max
    plain = rows.withColumn("want", agg("v").over(w))
    if func == "sum":
        plain = plain.withColumn("want", F.coalesce("want", F.lit(0.0)))
    got = running_aggregate(
        rows,
        ["grp"],
        "pos",
        "v",
        func,
        "got",
        include_current=include_current,
        tiebreak_cols=("tie", "v"),
        chunk_size=chunk_size,
    )
    key = ("grp", "pos", "tie", "v")
    have = {tuple(r[k] for k in key): r.got for r in got.collect()}
    want = {tuple(r[k] for k in key): r.want for r in plain.collect()}
    assert len(have) == rows.count()
    assert have.keys() == want.keys()
    for k, v in want.items():
        assert have[k] == pytest.approx(v)


def test_chunk_numbers_are_floor_division(spark):
    df = spark.createDataFrame([(-5,), (-1,), (0,), (7,), (8,), (1 << 40,)], "x long")
    got = [r.c for r in df.select(chunk_of(F.col("x"), 8).alias("c")).collect()]
    assert got == [-1, -1, 0, 0, 1, 1 << 37]
    with pytest.raises(ValueError):
        chunk_of(F.col("x"), 6)
