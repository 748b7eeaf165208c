"""Near-duplicate texts by SimHash fingerprints and anchor points.

Two fingerprints that differ in at most four bits differ in at most one bit in one of
three parts of 21 or 22 bits.  The anchors of a part are the words of the binary
Golay code of length 23: every point lies within three bits of exactly one anchor
(its home).  Each fingerprint is copied to all anchors within 3 + 1 bits, at most six
per part, so both fingerprints of any such pair meet at a home.  Only there
they are compared, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventide.llm.links import connected_components, deal_pairs_of_chunks, land, local_roots
from eventide.llm.texts import split_words, text_blocks

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
GROUP_ROWS = 1 << 16

GOLAY_GENERATOR = 0b101011100011
PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and width


def fingerprint_texts(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text's word shingles; 0 where there is no word."""
    out = np.zeros(len(texts), "u8")
    for first, block in text_blocks(texts):
        flat, ends = split_words(block)
        counts = np.diff(ends)
        long = counts >= words
        shingles = []
        n_shingles = counts[long] - words + 1
        if long.any():
            start = np.repeat(ends[:-1][long] - np.cumsum(n_shingles) + n_shingles, n_shingles)
            start = pa.array(start + np.arange(start.size))
            shingles = [pc.binary_join_element_wise(*(flat.take(pc.add(start, k)) for k in range(words)), " ")]
        short = np.flatnonzero((counts > 0) & ~long)
        whole = pa.array([" ".join(flat.slice(ends[i], counts[i]).to_pylist()) for i in short], pa.string())
        hashes = [_hash_all(x) for x in [*shingles, whole]]
        rows = np.concatenate([np.repeat(np.flatnonzero(long), n_shingles), short])
        out[first : first + len(block)] = _majority(np.concatenate(hashes), rows, len(block))
    return out


def _hash_all(strings: pa.Array) -> np.ndarray:
    if not len(strings):
        return np.zeros(0, "u8")
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, "i4")[strings.offset : strings.offset + len(strings) + 1].tolist()
    parts = map(memoryview(data or b"").__getitem__, map(slice, at, at[1:]))
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), "u8", len(strings))


def _majority(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, the bits set in over half of its hashes; equal rows are adjacent."""
    out = np.zeros(n, "u8")
    if rows.size:
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        totals = np.diff(np.r_[starts, rows.size])
        bits = np.unpackbits(hashes.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts, axis=0, dtype="i4")
        packed = np.packbits(2 * ones > totals[:, None], axis=1, bitorder="little")
        out[rows[starts]] = packed.view("<u8").ravel()
    return out


@F.arrow_udf(LongType())
def _fingerprint(text: pa.Array) -> pa.Array:
    return pa.array(fingerprint_texts(text).view("i8"))


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with a signed long SimHash of 4-word shingles; null and blank texts get 0."""
    return docs.withColumn(out, _fingerprint(F.col(text)))


def _syndrome(x: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the code's generator."""
    x = x.copy()
    for bit in range(22, 10, -1):
        x ^= np.where(x >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return x


@cache
def anchor_offsets() -> np.ndarray:
    """By syndrome: the XOR masks to the home anchor and to the others within four bits, or -1."""
    masks = np.array([sum(1 << b for b in c) for w in range(5) for c in combinations(range(23), w)])
    found = [[] for _ in range(2048)]
    for s, mask in zip(_syndrome(masks), masks):
        found[s].append(mask)  # lightest first, so the home leads
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def anchors_of(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Batches of (row, anchor, whether the anchor is the row's home)."""
    for part, (bit, width) in enumerate(PARTS):
        x = (prints >> np.uint64(bit) & np.uint64((1 << width) - 1)).astype("i8")
        masks = anchor_offsets()[_syndrome(x)]
        for k in range(6):
            rows = np.flatnonzero(masks[:, k] >= 0)
            yield rows, (part << 23) + (x[rows] ^ masks[rows, k]), k == 0


def _deal_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column(0).to_numpy(zero_copy_only=False)
        for rows, anchor, home in anchors_of(own.view("u8")):
            columns = [own[rows], anchor, np.full(rows.size, home)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "anchor", "home"])


def _compare_at_anchor(table: pa.Table) -> pa.Table:
    prints = table["print"].to_numpy().view("u8")
    home, chunk = (table[c].to_numpy() for c in ("home", "chunk"))
    across = table["low"][0].as_py() != table["high"][0].as_py()

    def near(rows, columns):
        found = np.bitwise_count(prints[rows, None] ^ prints[columns]) <= MAX_BITS
        found &= home[rows, None] | home[columns]
        return found & (chunk[rows, None] != chunk[columns]) if across else found

    every = np.arange(prints.size)
    linked = np.zeros(prints.size, bool)
    homes = np.flatnonzero(home)
    for at in range(0, homes.size, 256):
        rows = homes[at : at + 256]
        found = near(rows, every)
        found[np.arange(rows.size), rows] = False
        linked[rows] |= found.any(axis=1)
        linked |= found.any(axis=0)
    some = np.flatnonzero(linked)
    root = local_roots(some.size, lambda r, c: near(some[r], some[c]))
    signed = prints.view("i8")[some]
    keep = root != np.arange(some.size)
    return pa.table({"a": signed[keep], "b": signed[root[keep]]})


def link_fingerprints(prints: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints (column ``fingerprint``, distinct longs)
    differing in four bits or fewer.  Not every such pair is an edge, but each is joined by a path."""
    dealt = prints.select("fingerprint").mapInArrow(_deal_to_anchors, "print long, anchor long, home boolean")
    groups = deal_pairs_of_chunks(dealt, "anchor", "print", group_rows).groupBy("anchor", "low", "high")
    return groups.applyInArrow(_compare_at_anchor, "a long, b long")


def _group_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id, root)`` by row; ``root`` is one fingerprint of the component."""
    rows = land(with_fingerprints(docs.select("doc_id", "text")).select("doc_id", "fingerprint"), "fingerprints")
    prints = land(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(link_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    placed = land(placed, "components")
    names = land(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = land(placed.join(names, "root").select("fingerprint", "component_id", "root"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Texts whose fingerprints differ in at most four bits are linked; ``component_id`` is the
    smallest doc_id that links reach.  Null and blank texts have fingerprint 0 and link like
    any other.  A null doc_id names no component, so one without any other id has a null name.
    Repeated rows stay.  Copies are compared once.
    """
    return _group_texts(docs).drop("root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``, with all its columns: the one with the smallest doc_id.
    Rows without a doc_id come last in that order.  All blank and null texts are one component."""
    keys = [F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("id")]
    groups = _group_texts(docs).groupBy("root")
    kept = land(groups.agg(F.min(F.struct(*keys, "fingerprint")).alias("first")).select("first.*"), "kept")
    whole = with_fingerprints(docs.select("doc_id", "text", F.struct("*").alias("row"))).select("row", "fingerprint", *keys)
    # Repeated rows are dropped on the join's own keys, so texts are shuffled once.
    return whole.join(kept, kept.columns).dropDuplicates(kept.columns).select("row.*")
