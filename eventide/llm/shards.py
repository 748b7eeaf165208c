"""Spreading records over shards of near equal size through virtual slots.

Records are hashed into a fixed number of slots, and a small table says which shard holds each slot.  New shards
or uneven growth only edit that table: a few slots move, and all other records stay where they are.  Every
edit is a new version, so readers of an older one still find their records.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.links import land
from eventide.sources.files import path_exists, write_once

SLOTS = 8192
SHARDS = 40
ROW_BYTES = 16  # what a record takes beside its text
TOLERANCE = 0.01
MAP_SCHEMA = "slot int, shard int"


def virtual_slot(record_id: str, slots: int = SLOTS) -> Column:
    """The slot of a record, which never changes."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def balance(
    sizes: Mapping[int, int],
    shards: int,
    slots: int = SLOTS,
    current: Mapping[int, int] | None = None,
    tolerance: float = TOLERANCE,
) -> dict[int, int]:
    """The shard of every slot, given the bytes of those in use.

    Slots keep their ``current`` shard while it exists and every shard is within ``tolerance`` of its share.
    Otherwise shards give up slots that they can spare, large ones last.  Slots without a shard go, largest first, to the
    emptiest one.
    """
    used = sorted((s for s in sizes if sizes[s]), key=lambda s: (-sizes[s], s))
    placed = {s: shard for s, shard in (current or {}).items() if shard < shards}
    held, full = [0] * shards, set()
    for slot in used:
        if slot in placed:
            held[placed[slot]] += sizes[slot]
    # A slot larger than a shard's share fills one alone; the others share the rest.
    left = sum(sizes.values())
    share = left / shards
    for others, slot in zip(range(shards - 1, 0, -1), used):
        if sizes[slot] <= share:
            break
        full.add(placed.get(slot))
        left -= sizes[slot]
        share = left / others
    if any(abs(h - share) > tolerance * share for shard, h in enumerate(held) if shard not in full):
        for slot in sorted(used, key=lambda s: sizes[s] > tolerance * share):
            if slot in placed and held[placed[slot]] - sizes[slot] >= share * (1 - tolerance):
                held[placed.pop(slot)] -= sizes[slot]
    emptiest = [(bytes_held, shard) for shard, bytes_held in enumerate(held)]
    heapq.heapify(emptiest)
    for slot in used:
        if slot not in placed:
            bytes_held, placed[slot] = emptiest[0]
            heapq.heapreplace(emptiest, (bytes_held + sizes[slot], placed[slot]))
    return {slot: placed.get(slot, slot % shards) for slot in range(slots)}


def save_map(spark: SparkSession, slot_map: Mapping[int, int], folder: str, version: int) -> None:
    """Store a version of the slot map.  A version that is there already stays as it is."""
    rows = spark.createDataFrame(sorted(slot_map.items()), MAP_SCHEMA)
    path = f"{folder}/version={version}"
    write_once(rows, path, lambda w: w.parquet(path), ["slot"])


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """The newest stored version, or null if there is none."""
    if not path_exists(spark, folder):
        return None
    return spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder).agg(F.max("version")).first()[0]


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """A stored version of the slot map."""
    return dict(spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}").collect())


def shard_records(docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, position, map_version)`` for every row of ``docs(doc_id, text)``.

    ``folder`` keeps the versions of the slot map.  The newest one is used as long as it is in balance;
    otherwise an edited one is added.  ``position`` counts the records of a shard from 0.  A null text has no bytes, like
    an empty one.  Rows with equal ids, and those without one, share a slot.  The driver handles the ``slots``
    entries of the map, however many records there are.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = land(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            virtual_slot("doc_id", slots).alias("virtual_slot"),
        ),
        "sizes",
    )
    facts = {r.virtual_slot: r for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    version = latest_version(spark, folder)
    current = None if version is None else load_map(spark, folder, version)
    slot_map = balance({s: r.size for s, r in facts.items()}, shards, slots, current)
    if slot_map != current:
        version = 0 if version is None else version + 1
        save_map(spark, slot_map, folder, version)

    # The records of a shard stand in the order of its slots, so only slots are ever sorted.
    first, filled = {}, [0] * shards
    for slot in sorted(facts):
        first[slot] = filled[slot_map[slot]]
        filled[slot_map[slot]] += facts[slot].rows
    places = spark.createDataFrame([(s, slot_map[s], first[s]) for s in facts], "virtual_slot int, shard int, first long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return sized.join(F.broadcast(places), "virtual_slot").select(
        *sized.columns, "shard", (F.col("first") + rank - 1).alias("position"), F.lit(version).alias("map_version")
    )
