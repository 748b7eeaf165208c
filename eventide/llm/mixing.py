"""Mixing document sources to target weights.

Each source gets a budget of words.  Whole passes over the source use most of it.  For the
rest, documents are counted by exact length, each length gives its share, and a bounded knapsack
over the lengths still in stock fits what remains.  Documents of a chosen length are
picked in a seeded order.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.links import land
from eventide.llm.texts import WORD
from eventide.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
SLOTS = 64
KNAPSACK_WORDS = 1 << 16
BROADCAST_ROWS = 1_000_000


def targets(sizes: dict[str | None, int], weights=WEIGHTS, share=SHARE, most=MOST_PASSES) -> dict[str | None, float]:
    """Words wanted of each source.  Weights repeat over the sources by name, null last.
    A target stops at ``most`` times the source, and the others share the excess by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left = {}, share * sum(sizes.values())
    while weight:
        unit = left / sum(weight.values())
        full = [s for s in weight if unit * weight[s] >= most * sizes[s]]
        for s in full or list(weight):
            out[s] = float(most * sizes[s]) if full else unit * weight[s]
            left -= out[s]
            del weight[s]
    return out


def fit_budget(stock: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """How many documents of each length to take so that their words come as near below ``budget``
    as the lengths allow."""
    total = sum(n * size for size, n in stock.items())
    taken = {size: n * budget // total for size, n in stock.items()} if total else {}
    left = budget - sum(n * size for size, n in taken.items())
    order = sorted(s for s in taken if s)
    random.Random(seed).shuffle(order)
    for size in order:  # one more of each length, until the knapsack is small
        if left > KNAPSACK_WORDS and taken[size] < stock[size] and size <= left:
            taken[size] += 1
            left -= size
    reached, steps = 1, []  # bit s: the sum s can be reached
    for size in order:
        n, lot = min(stock[size] - taken[size], left // size), 1
        while n > 0 and not reached >> left & 1:
            lot = min(lot, n)
            steps.append((size, lot, reached))
            reached |= (reached << size * lot) & ((1 << left + 1) - 1)
            n, lot = n - lot, lot * 2
    at = reached.bit_length() - 1
    for size, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += lot
            at -= size * lot
    return taken


def _choose(counts: pd.DataFrame) -> pd.DataFrame:
    """For one source's counts by length, how many documents to take of each."""
    budget = int(counts["target"].iloc[0] - counts["passes"].iloc[0] * counts["source_size"].iloc[0] + 0.5)
    taken = fit_budget(dict(zip(counts["size"], counts["n"])), budget)
    return counts.assign(wanted=counts["size"].map(taken).fillna(0).astype("int64"))[["source_no", "size", "wanted"]]


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draws(docs: DataFrame, seed: int) -> dict[str, Column]:
    """The order in which documents of one source and length are taken: by slot, then by draw."""
    draw = F.xxhash64("doc_id", F.lit(seed))
    return {"size": word_count("text"), "draw": draw, "slot": F.pmod(draw, F.lit(SLOTS))}


def mix_sources(docs: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_PASSES, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken, passes, slot, draw)`` for every row of
    ``docs(doc_id, text, source)``.

    ``size`` is the number of words (null text: 0), ``copies`` how often the mix repeats the document and
    ``taken`` the words that gives.  Every document of a source is in its ``passes``; those that come first by
    ``slot`` and ``draw`` are in once more.  Documents without words are in the whole passes only.
    Repeated rows are drawn each for itself.  The list of sources goes through the driver.
    """
    spark = docs.sparkSession
    drawn = docs.select("doc_id", "source", *(c.alias(name) for name, c in _draws(docs, seed).items()))
    sized = land(drawn, "sizes")
    sizes = {r.source: r.total for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    wanted = targets(sizes, weights, share, most)
    rows = [(i, s, sizes[s], t, int(t // sizes[s]) if sizes[s] else 0) for i, (s, t) in enumerate(wanted.items())]
    sources = spark.createDataFrame(rows, "source_no int, name string, source_size long, target double, passes int")
    sources = broadcast_if_small(sources, BROADCAST_ROWS)
    sized = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
    length = ["source_no", "size"]
    counts = land(sized.groupBy(*length, "slot", "source_size", "target", "passes").agg(F.count("*").alias("n")), "counts")
    lengths = counts.groupBy(*length, "source_size", "target", "passes").agg(F.sum("n").alias("n"))
    chosen = land(lengths.groupBy("source_no").applyInPandas(_choose, "source_no int, size long, wanted long"), "choices")
    before = F.sum("n").over(Window.partitionBy(*length).orderBy("slot")) - F.col("n")
    extra = F.least(F.greatest(F.col("wanted") - before, F.lit(0)), F.col("n")).alias("extra")
    slots = counts.join(chosen, length).select(*length, "slot", extra)
    rank = F.row_number().over(Window.partitionBy(*length, "slot").orderBy("draw", "doc_id"))
    mixed = sized.join(slots, [*length, "slot"]).withColumn("copies", F.col("passes") + (rank <= F.col("extra")).cast("int"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", taken, "passes", "slot", "draw")


def apply_mix(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, or left out.
    Rows alike in doc_id, source and size are taken alike, as often as the one taken most.

    A small table says for each source and length up to which draw documents are taken once more, so each
    document decides for itself and no text is shuffled.  Null and empty texts follow their source's whole passes.
    """
    once_more = F.max(F.when(F.col("copies") > F.col("passes"), F.struct("slot", "draw"))).alias("last")
    lengths = mix_sources(docs, seed=seed, **options).groupBy("source", "size").agg(F.max("passes").alias("passes"), once_more)
    lengths = land(lengths.withColumnsRenamed({"source": "of_source", "size": "of_size"}), "copies")
    drawn = docs.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in _draws(docs, seed).items()))
    same = F.col("row.source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
    found = drawn.join(broadcast_if_small(lengths, BROADCAST_ROWS), same)
    extra = F.coalesce(F.struct("slot", "draw") <= F.col("last"), F.lit(False)).cast("int")
    copies = F.array_repeat(F.lit(0), F.col("passes") + extra)
    return found.select("row", F.explode(copies)).select("row.*")
