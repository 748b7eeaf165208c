"""Copying a log to more partitions: order, places and consumer positions against plain Python."""

import pytest

from eventide.functions.key_hash import murmur2
from eventide.plans.repartitioning import repartition_log_job, repartitioned_log
from eventide.sources import tables
from rows import records_df
from tables import data_root, table_folders


def plain_copy(records, partitions):
    """(partition, offset) of every (source partition, source offset)."""
    clock, placed = {}, []
    for r in sorted(records, key=lambda r: (r.partition, r.offset)):
        time = r.timestamp.timestamp() if r.timestamp is not None and r.timestamp.timestamp() >= 0 else -1
        clock[r.partition] = max(clock.get(r.partition, -1), time)
        to = r.partition % partitions if r.key is None else murmur2(r.key.encode()) % partitions
        placed.append((to, clock[r.partition], r.partition, r.offset))
    ends, found = {}, {}
    for to, _, partition, offset in sorted(placed):
        found[partition, offset] = to, ends.get(to, 0)
        ends[to] = ends.get(to, 0) + 1
    return found, ends


@pytest.mark.parametrize("folder_name", table_folders("sf0.001", "odd"))
def test_copy_and_positions_equal_plain_python(spark, folder_name, scratch_dir):
    folder = str(data_root() / folder_name)
    records = tables.log_records(spark, folder).distinct().collect()
    partitions = 2 * (max(r.partition for r in records) + 1)
    places, ends = plain_copy(records, partitions)
    copied = repartition_log_job(spark, folder, to_dir=scratch_dir).collect()
    want = sorted(repr((*places[r.partition, r.offset], r.partition, r.offset, r.key, r.value, r.timestamp)) for r in records)
    assert want == sorted(
        repr((r.partition, r.offset, r.source_partition, r.source_offset, r.key, r.value, r.timestamp)) for r in copied
    )

    latest = {}
    for c in sorted(tables.commits(spark, folder).collect(), key=lambda c: (c.committed_at, c.committed_offset)):
        latest[c.group_id, c.partition] = c.committed_offset
    positions = {(g, n): ends.get(n, 0) for g in {g for g, _ in latest} for n in range(partitions)}
    for group in {g for g, _ in latest}:
        for (partition, offset), (to, at) in places.items():
            if offset >= latest.get((group, partition), offset):
                positions[group, to] = min(positions[group, to], at)
    found = spark.read.parquet(f"{scratch_dir}/positions").collect()
    assert {(r.group_id, r.partition): r.committed_offset for r in found} == positions
    assert len(found) == len(positions)


def test_places_over_many_ranges(spark, tmp_path):
    """One key holds nearly all records, and a clock far ahead holds still."""
    rows = [("a" if i % 50 else None, "{}", 10**9 if i == 3 else i, i % 2, i) for i in range(3000)]
    records = records_df(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copied = repartitioned_log(records, 5, str(tmp_path / "sorted")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places, _ = plain_copy(records.collect(), 5)
    assert {(r.source_partition, r.source_offset): (r.partition, r.offset) for r in copied} == places


def test_an_empty_log(spark, tmp_path):
    assert repartitioned_log(records_df(spark, []), 3, str(tmp_path / "sorted")).count() == 0
