"""Acknowledged publishing: places in the log, failed runs and repeated ones."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventide.functions.key_hash import key_partition, murmur2
from eventide.plans import receipts
from eventide.plans.publishing import outbox_outcomes
from eventide.sources import tables


def test_known_hashes():
    assert murmur2(b"21") == 1173551340
    assert all(0 <= murmur2(b"x" * n) < 1 << 31 for n in range(9))


def test_partition_of_each_key(spark):
    keys = ["21", "", "TYPE1", "é", None, "21"]
    found = spark.createDataFrame([(k,) for k in keys], "key string").select(key_partition(F.col("key"), 7).alias("p"))
    assert [r.p for r in found.collect()] == [None if k is None else murmur2(k.encode()) % 7 for k in keys]


def test_receipts_say_where_each_message_is(spark, sf001, scratch_dir):
    found = receipts.publish_with_receipts_job(spark, sf001, log_dir=scratch_dir).collect()
    ends = dict(tables.log_records(spark, sf001).groupBy("partition").agg(F.max("offset")).collect())
    outcomes = outbox_outcomes(tables.outbox(spark, sf001), tables.registry(spark, sf001))
    accepted = outcomes.where("reject_reason IS NULL").orderBy("message_id").collect()
    want = []
    for r in accepted:
        partition = murmur2(r.key.encode()) % (max(ends) + 1)
        ends[partition] = ends.get(partition, -1) + 1
        want.append((r.message_id, r.key, partition, ends[partition]))
    assert sorted(map(tuple, found)) == want
    log = receipts.acknowledged_records(spark, scratch_dir)
    values = {(r.partition, r.offset): (r.key, r.value, r.timestamp) for r in log.collect()}
    assert values == {place: (r.key, r.value, r.timestamp) for r, (_, _, *place) in zip(accepted, want) for place in [tuple(place)]}


def test_a_failed_run_shows_nothing_and_a_repeated_one_adds_nothing(spark, sf001, scratch_dir):
    outcomes = outbox_outcomes(tables.outbox(spark, sf001), tables.registry(spark, sf001)).limit(200)
    ends = spark.createDataFrame([], "partition int, end_offset long")
    broken = outcomes.withColumn("value", F.when(F.col("message_id") % 50 == 0, F.raise_error("no broker")).otherwise(F.col("value")))
    with pytest.raises(PySparkException):
        receipts.publish_with_receipts(broken, 3, ends, scratch_dir, "first").collect()
    assert receipts.acknowledged_records(spark, scratch_dir).count() == 0
    one = receipts.publish_with_receipts(outcomes, 3, ends, scratch_dir, "first").collect()
    again = receipts.publish_with_receipts(outcomes, 3, ends, scratch_dir, "first").collect()
    assert one and sorted(one) == sorted(again)
    assert receipts.acknowledged_records(spark, scratch_dir).count() == len(one)
