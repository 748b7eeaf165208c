"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median along a random direction.  Vectors
near a split go to both sides.  Vectors that share a leaf of any tree are compared, in
double precision.  A pair that shares several leaves counts in the first only, so links
are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.links import connected_components, deal_pairs_of_chunks, land, local_roots

LEAST_COSINE = 0.9
TREES = 6
LEAF_ROWS = 500
OVERLAP = 0.1  # share of a node's vectors that go to both sides
SAMPLE_ROWS = 20_000
GROUP_ROWS = 2048
COMPARED = "key long, copies long, vector array<float>, leaf int, leaves array<int>"


@dataclass(frozen=True)
class Forest:
    """Splits by tree and node; the children of node i are 2i + 1 and 2i + 2."""

    directions: np.ndarray
    cuts: np.ndarray
    margins: np.ndarray
    depth: int

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves, ascending by row and leaf."""
        found = []
        for tree in range(len(self.directions)):
            row, node = np.arange(len(unit)), np.zeros(len(unit), "i8")
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", unit[row], self.directions[tree, node]) - self.cuts[tree, node]
                left, right = along <= self.margins[tree, node], along > -self.margins[tree, node]
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            found.append((row, node + (tree << self.depth + 1)))
        row, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def fit_forest(sample: np.ndarray, count: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Trees whose leaves hold about ``LEAF_ROWS`` of ``count`` vectors, fitted on unit vectors drawn from them."""
    rng = np.random.default_rng(seed)
    depth = max(0, min(ceil(log2(max(1, count) / LEAF_ROWS)), int(log2(max(1, len(sample)) / 16))))
    nodes = max(1, 2**depth - 1)
    directions = rng.normal(size=(trees, nodes, sample.shape[1]))
    cuts, margins = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = members.pop(node)
            along = sample[own] @ directions[tree, node]
            cuts[tree, node] = cut = np.median(along) if own.size else 0.0
            margins[tree, node] = np.quantile(abs(along - cut), OVERLAP) if own.size else 0.0
            members[2 * node + 1], members[2 * node + 2] = own[along <= cut], own[along > cut]
    return Forest(directions, cuts, margins, depth)


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows as float64 vectors of length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _deal_to_leaves(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, leaf = forest.leaves(_unit(batch.column("vector")))
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows)))
            own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf, pa.int32()))
            out = batch.take(pa.array(row))
            columns = [*(out.column(c) for c in ("key", "copies", "vector")), pa.array(leaf, pa.int32()), own.take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "copies", "vector", "leaf", "leaves"])


def _compare_in_leaf(table: pa.Table, least: float) -> pa.Table:
    unit, n = _unit(table["vector"]), len(table)
    chunk, across = table["chunk"].to_numpy(), table["low"][0].as_py() != table["high"][0].as_py()

    def near(rows, columns):
        found = unit[rows] @ unit[columns].T >= least
        found &= rows[:, None] != columns
        return found & (chunk[rows, None] != chunk[columns]) if across else found

    every = np.arange(n)
    blocks = [every[at : at + 256] for at in range(0, n, 256)]
    some = np.concatenate([rows[near(rows, every).any(axis=1)] for rows in blocks])
    if not some.size:
        return pa.table({"key": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    # Earlier leaves of each linked vector, to leave out pairs that were counted there.
    leaves = table["leaves"].combine_chunks().take(pa.array(some))
    owner = np.repeat(np.arange(some.size), leaves.value_lengths().to_numpy())
    leaf = leaves.flatten().to_numpy()
    before = leaf < table["leaf"][0].as_py()
    names, at = np.unique(leaf[before], return_inverse=True)
    earlier = np.zeros((some.size, max(1, names.size)), "f4")
    earlier[owner[before], at] = 1
    copies, links = table["copies"].to_numpy()[some], np.zeros(some.size, "i8")
    for a in range(0, some.size, 256):
        new = near(some[a : a + 256], some) & (earlier[a : a + 256] @ earlier.T == 0)
        links[a : a + 256] = new @ copies
    root = local_roots(some.size, lambda r, c: near(some[r], some[c]))
    key = table["key"].to_numpy()[some]
    return pa.table({"key": key, "root": key[root], "links": links})


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int = TREES, seed: int = 0) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Links join vectors whose cosine is at least ``least``; some of those may be missed, and none below
    is made.  Vectors that are null, zero or not finite throughout link with nothing and are kept.  Equal
    vectors are compared once and counted each.  Vectors whose length is not the table's most common one
    have no angle to the others and link with nothing either.
    The trees are fitted on ``SAMPLE_ROWS`` vectors and hold all.
    """
    vector = F.col("embedding").cast("array<float>")
    lengths = vectors.where(_comparable(vector)).groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    usual = _comparable(vector) & (F.size("embedding") == (common.length if common else 0))
    rows = vectors.select("vec_id", F.when(usual, vector).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = land(rows.where("key is not null").groupBy("key", "vector").agg(F.count("*").alias("copies")), "vectors")
    rows = land(rows.select("vec_id", "key"), "vector-ids")
    sample = distinct.orderBy("key").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    unit = _unit(sample) if len(sample) else np.zeros((0, 1))
    forest = fit_forest(unit, distinct.count(), trees, seed)
    dealt = distinct.mapInArrow(partial(_deal_to_leaves, forest=forest), COMPARED)
    groups = deal_pairs_of_chunks(dealt, "leaf", "key", GROUP_ROWS).groupBy("leaf", "low", "high")
    found = land(groups.applyInArrow(lambda table: _compare_in_leaf(table, least), "key long, root long, links long"), "links")
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    totals = (
        distinct.select("key", "copies")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select("key", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    totals = land(totals, "totals")
    ids = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"))
    names = totals.join(ids, "key").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = land(totals.join(names, "root").select("key", "n_links", "component_id"), "named")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
