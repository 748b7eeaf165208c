"""Encoding round trips and the seeded synthetic producers."""

import hashlib
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.functions.json_codec import encode_envelope
from eventide.operators.validate import classify_records
from eventide.plans import publishing
from eventide.sources import tables
from eventide.sources.synthetic import generate_messages
from rows import registry_df


def test_envelope_round_trip_on_outbox(spark, sf001):
    outbox = tables.outbox(spark, sf001)
    encoded = publishing.encode_envelope_json(spark, sf001).join(outbox, "message_id")
    rows = encoded.collect()
    assert len(rows) == outbox.count()
    for r in rows:
        doc = json.loads(r.value)
        assert list(doc) == ["messageData"]
        inner = doc["messageData"]
        assert list(inner) == ["generatorName", "messageType", "businessValue"]
        assert inner["generatorName"] == r.generator_name
        assert inner["messageType"] == r.message_type
        v = r.business_value
        if v is None:
            assert inner["businessValue"] is None
        elif math.isnan(v):
            assert inner["businessValue"] == "NaN"
        elif math.isinf(v):
            assert inner["businessValue"] == ("Infinity" if v > 0 else "-Infinity")
        else:
            assert np.float32(inner["businessValue"]) == np.float32(v)


def test_decoding_undoes_encoding(spark):
    # Made-up producer names, including odd ones.
    names = ["Generator 1", None, "Générateur 7", 'quote " and \\ back', "tab\there", "x" * 5000]
    values = [1.5, -42.25, 0.1, 16777216.0, 3.4028234e38, 1e-30]
    df = spark.createDataFrame(
        [(i, n, "TYPE1", v) for i, (n, v) in enumerate(zip(names, values))],
        "offset long, generator_name string, message_type string, business_value float",
    )
    records = df.select(
        F.lit("TYPE1").alias("key"),
        encode_envelope(F.col("generator_name"), F.col("message_type"), F.col("business_value")).alias("value"),
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("partition"),
        F.col("offset"),
    )
    back = {r.offset: r for r in classify_records(records, registry_df(spark)).collect()}
    for i, (n, v) in enumerate(zip(names, values)):
        assert back[i].reject_reason is None
        assert back[i].generator_name == n
        assert np.float32(back[i].business_value) == np.float32(v)


def test_generator_is_independent_of_partitioning(spark):
    reg = registry_df(spark)
    a = generate_messages(spark, reg, 3000).collect()
    b = generate_messages(spark, reg, 3000).repartition(7).collect()
    assert sorted(a, key=lambda r: r.id) == sorted(b, key=lambda r: r.id)
    c = {r.id: r for r in generate_messages(spark, reg, 3000, seed=7).collect()}
    assert any(c[r.id].business_value != r.business_value for r in a)


def test_generator_shape(spark):
    reg = registry_df(spark)
    rows = generate_messages(spark, reg, 30000, producers=3).orderBy("id").collect()
    types = [r.message_type for r in rows]
    counts = {t: types.count(t) for t in set(types)}
    assert set(counts) == {"TYPE1", "TYPE2", "TYPE3", "TYPE4", "TYPE5"}
    assert max(counts.values()) / min(counts.values()) < 1.1
    assert all(0 <= r.business_value < 10 for r in rows)
    assert {r.generator_name for r in rows} == {"Generator 1", "Generator 2", "Generator 3"}
    by_producer = {}
    for r in rows:
        by_producer.setdefault(r.generator_name, []).append(r.event_time)
    for times in by_producer.values():
        gaps = [(b - a).total_seconds() * 1000 for a, b in zip(times, times[1:])]
        assert 1000 < min(gaps) and max(gaps) < 2000
        assert abs(sum(gaps) / len(gaps) - 1500) < 5


def test_generated_value_is_the_rounded_quotient(spark):
    reg = registry_df(spark)
    row = generate_messages(spark, reg, 1, seed=42).collect()[0]

    h = int(hashlib.md5(b"42:value:0").hexdigest()[:8], 16)
    assert np.float32(row.business_value) == np.float32((h % 1000000) / 100000)


@pytest.mark.parametrize("n", [0, 1, 7])
def test_synthetic_end_to_end_small_sizes(spark, sf001, n):
    df = publishing.synthetic_end_to_end_totals(spark, sf001, n=n)
    assert df.columns == ["key", "window_start", "window_end", "total_value"]
    assert df.count() <= n


def test_bare_message_and_total_shapes(spark):
    from eventide.functions.json_codec import decode_message, decode_total, encode_message, encode_total

    df = spark.createDataFrame([("Generator 2", "TYPE3", 2.5, 7.25)], "g string, t string, v float, total double")
    out = df.select(
        decode_message(encode_message(F.col("g"), F.col("t"), F.col("v"))).alias("m"),
        decode_total(encode_total(F.col("total"))).alias("total"),
        encode_total(F.col("total")).alias("total_json"),
    ).collect()[0]
    assert (out.m.generator_name, out.m.message_type, out.m.business_value) == ("Generator 2", "TYPE3", 2.5)
    assert out.total == 7.25
    assert json.loads(out.total_json) == {"totalValue": 7.25}


def test_ordered_fold_with_a_custom_adder(spark):
    from eventide.operators.aggregates import ordered_fold
    from eventide.plans.replay import LAND_NONE, replay
    from rows import payload, records_df

    # Made-up values; the adder keeps only the last value seen, so order matters.
    rows = [("TYPE1", payload(value=str(v)), 100 + i, 0, i) for i, v in enumerate([3.0, 1.0, 2.0])]
    rows.append(("TYPE2", payload(mtype='"TYPE2"', value="9"), 60000, 0, 9))
    rp = replay(records_df(spark, rows), registry_df(spark), land=LAND_NONE)
    from pyspark.sql import types as T

    last = ordered_fold(rp.closed_kept(), 0.0, lambda acc, x: x, T.DoubleType())
    got = {r.key: r.total_value for r in last.collect()}
    assert got == {"TYPE1": 2.0}
