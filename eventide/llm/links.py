"""Helpers of the near-duplicate operators: comparing bounded groups and joining
linked items into components, without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_folder


def land(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back,
    so later steps do not recompute it when an executor is lost."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal_pairs_of_chunks(df: DataFrame, group: str, item: str, limit: int) -> DataFrame:
    """Split groups of over ``limit`` rows into chunks, one task group for each pair of chunks.

    Adds ``chunk`` (the row's own), ``low`` and ``high`` (the pair).  Every two rows
    of a group meet in exactly one ``(group, low, high)`` where ``low <= high`` are their
    chunks.  The number of distinct ``group`` values must be bounded, as the list of
    large groups is broadcast.
    """
    large = (
        df.groupBy(group)
        .count()
        .where(F.col("count") > limit)
        .select(group, F.ceil(F.col("count") / limit).cast("int").alias("chunks"))
    )
    n = F.coalesce("chunks", F.lit(1))
    return (
        df.join(F.broadcast(large), group, "left")
        .withColumn("chunk", F.pmod(F.xxhash64(item), n).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("low", F.least("chunk", "_other"))
        .withColumn("high", F.greatest("chunk", "_other"))
        .drop("_other", "chunks")
    )


def local_roots(n: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray], step: int = 256) -> np.ndarray:
    """For items 0 to n-1, the index of one item of the same component.

    ``near(rows, columns)`` gives their link matrix.  Each item is compared only
    with items not yet reached, so memory stays at ``step * n``.
    """
    root = np.arange(n)
    left = np.arange(n)
    while left.size:
        seed, front, left = left[0], left[:1], left[1:]
        while front.size and left.size:
            hit = np.zeros(left.size, bool)
            for at in range(0, front.size, step):
                hit |= near(front[at : at + step], left).any(axis=0)
            front, left = left[hit], left[~hit]
            root[front] = seed
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, longs; one root per component.

    Each round, every node moves to the neighbour (or itself) that comes first in a
    fixed random order, and edges are redrawn between the new places.  That shrinks
    stars at once and chains by a constant factor.  All rounds are joins and
    aggregates on landed tables, so a hub with many edges can be split by AQE.
    """

    def place(c: str) -> F.Column:
        return F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))

    edges = land(edges.where("a <> b").select("a", "b").distinct(), "edges")
    hops = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        first = both.groupBy("node").agg(F.min(place("other")).alias("first"))
        hop = land(first.select("node", F.least("first", place("node")).getField("id").alias("root")), "hops")
        hops.append(hop)
        edges = (
            edges.join(hop.toDF("a", "to_a"), "a")
            .join(hop.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        edges = land(edges, "edges")
    if not hops:
        return edges.toDF("node", "root")
    roots = hops.pop()
    while hops:
        later = roots.toDF("root", "final")
        roots = hops.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return land(roots, "roots")
