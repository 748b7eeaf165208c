"""Clustering vectors of whole numbers around centroids, exactly.

The nearest centroid is found by an equal-average equal-variance search.  Centroids are sorted by
their mean component.  A vector looks outward from its own mean: once the means alone put the next centroid
farther away than the best one so far, all others are too.  Before that, a centroid is passed over if its
mean and deviation together put it farther away.  What is left is compared in whole numbers, so neither the
order of rows nor the number of tasks changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.links import land

SCALE = 256
LARGEST = 1 << 26  # the squared distance of 64 such components still fits a long
BLOCK_ROWS = 4096
LARGEST_LONG = (1 << 63) - 1


def whole_vectors(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """``floor(SCALE * x)`` of each component, at most ``LARGEST`` either way."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), size)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype("i8")


def _deviation(x: np.ndarray) -> np.ndarray:
    """Distance of each vector from the vector that repeats its mean."""
    return np.linalg.norm(x - x.mean(axis=1, keepdims=True), axis=1)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and the squared distance."""
    size = x.shape[1]
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    centres = centroids[order]
    means, spread = centres.mean(axis=1), _deviation(centres)
    own_mean, own_spread = x.mean(axis=1), _deviation(x)
    up = np.searchsorted(means, own_mean)
    down = up - 1
    best = np.full(len(x), np.iinfo("i8").max)
    found = np.full(len(x), len(centroids))
    edge = np.concatenate([means, [np.inf, -np.inf]])  # places one past either end
    left = np.arange(len(x))
    while left.size:
        above, below = edge[up[left]] - own_mean[left], own_mean[left] - edge[down[left]]
        at = np.where(above <= below, up[left], down[left])
        # Bounds are in floating point, so they get a little slack; the comparison below is exact.
        by_mean = size * np.minimum(above, below) ** 2 * (1 - 1e-9) - 1
        near = by_mean <= best[left]
        left, at, by_mean, above, below = (a[near] for a in (left, at, by_mean, above, below))
        up[left] += above <= below
        down[left] -= above > below
        by_both = by_mean + (own_spread[left] - spread[at]) ** 2 * (1 - 1e-9) - 1
        close = by_both <= best[left]
        row, at = left[close], at[close]
        distance = ((x[row] - centres[at]) ** 2).sum(axis=1)
        number = order[at]
        better = (distance < best[row]) | ((distance == best[row]) & (number < found[row]))
        best[row[better]], found[row[better]] = distance[better], number[better]
        left = left[(up[left] < len(centroids)) | (down[left] >= 0)]
    return found, best


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, BLOCK_ROWS):
        rows = batch.slice(at, BLOCK_ROWS)
        yield rows, whole_vectors(rows.column("vector"), size)


def _add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The count and sum of the vectors nearest to each centroid, of all the task's rows."""
    counts, sums = np.zeros(len(centroids), "i8"), np.zeros_like(centroids)
    for batch in batches:
        for _, x in _blocks(batch, centroids.shape[1]):
            cluster, _ = nearest(x, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            sums[cluster[order][starts]] += np.add.reduceat(x[order], starts, axis=0)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype("i4")), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
        ["cluster", "rows", "sums"],
    )


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, x in _blocks(batch, centroids.shape[1]):
            cluster, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(cluster.astype("i4")), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )


def usable_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``(vec_id, vector)`` of the rows with exactly ``size`` components, none null or non-finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size("embedding") == size) & ~bad).select("vec_id", F.col("embedding").alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids come first in a seeded order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.select(draw.alias("draw"), "vector").where("draw IS NOT NULL").orderBy("draw", "vector").limit(count)
    found = drawn.toArrow().column("vector")
    return whole_vectors(found, len(found[0])) if len(found) else np.zeros((0, 0), "i8")


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for each usable row of
    ``vectors(vec_id, embedding)``.

    Rows whose vector is null, of another length or not finite throughout are left out; no usable rows give
    an empty table.  Repeated rows count each for itself.  Rows without an id are clustered, but no centroid
    starts from them; if no row has an id there is nothing to start from, and the result is empty.  With fewer
    than ``count`` rows there are fewer clusters.  A component over ``LARGEST`` after scaling counts as that,
    and an inertia too large for a long as the largest long.
    Only the ``count`` centroids and their sums pass through the driver.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, size)
    centroids = first_centroids(usable, count, seed)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        usable = usable.limit(0)
        centroids = np.zeros((1, size), "i8")
    for _ in range(rounds):
        parts = usable.mapInArrow(partial(_add_up, centroids=centroids), "cluster int, rows long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("rows"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))))
        centroids = centroids.copy()
        for cluster, rows, sums in totals.collect():
            centroids[cluster] = np.array(sums) // rows
    placed = land(usable.mapInArrow(partial(_assign, centroids=centroids), schema), "clusters")

    inertia = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    capped = {c: min(int(total), LARGEST_LONG) for c, total in inertia.items()}
    whole = min(int(sum(inertia.values())), LARGEST_LONG)
    facts = spark.createDataFrame(
        [(c, total, whole, centroids[c].tolist()) for c, total in capped.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
