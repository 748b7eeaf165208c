"""Publishing and result outputs against record-by-record checks and round
trips."""

import json
import math
import os
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.functions.json_codec import decode_envelope, decode_total
from eventide.plans import publishing
from eventide.plans import windowed_totals as W
from eventide.plans.replay import replay
from eventide.sources.log import read_log_stream
from eventide.streaming import jobs
from rows import at, payload, records_df, registry_df


def test_publish_outbox_outcomes(spark, sf001):
    out = {r.message_id: r for r in publishing.publish_outbox_job(spark, sf001).collect()}
    outbox = pd.read_parquet(f"{sf001}/outbox_messages.parquet")
    registered = set(pd.read_parquet(f"{sf001}/message_types.parquet")["type_name"])
    assert len(out) == len(outbox)
    for row in outbox.itertuples():
        got = out[row.message_id]
        mtype = None if pd.isna(row.message_type) else row.message_type
        value = None if pd.isna(row.business_value) and not isinstance(row.business_value, float) else row.business_value
        if mtype not in registered:
            want = "unknown_type"
        elif value is None or math.isnan(value) or math.isinf(value):
            want = "bad_value"
        else:
            want = None
        assert got.reject_reason == want
        if want is None:
            assert got.key == mtype
            doc = json.loads(got.value)["messageData"]
            assert doc["messageType"] == mtype
            assert doc["generatorName"] == (None if pd.isna(row.generator_name) else row.generator_name)
            assert np.float32(doc["businessValue"]) == np.float32(value)
            assert (got.timestamp is None) == pd.isna(row.created_at)
        else:
            assert got.key is None and got.value is None and got.timestamp is None


def test_result_lines_read_back_to_totals(spark, sf001):
    totals = W.final_totals(spark, sf001).collect()
    lines = [r.line for r in W.final_result_lines(spark, sf001).collect()]
    parsed = sorted((line.rsplit(" = ", 1)[0], float(line.rsplit(" = ", 1)[1])) for line in lines)
    want = sorted((r.key, r.total_value) for r in totals)
    assert len(parsed) == len(want)
    for (gk, gv), (wk, wv) in zip(parsed, want):
        assert gk == wk and gv == pytest.approx(wv, rel=1e-12)


def test_published_totals_decode_back(spark, sf001):
    totals = {(r.key, r.window_start): r.total_value for r in W.final_totals(spark, sf001).collect()}
    published = W.publish_window_totals(spark, sf001)
    got = {(r.key, r.window_start): r.t for r in published.select("key", "window_start", decode_total(F.col("value")).alias("t")).collect()}
    assert got == pytest.approx(totals)
    sample = published.select("value").first().value
    assert list(json.loads(sample)) == ["totalValue"]


def test_generate_and_publish_round_trip(spark, sf001):
    records = publishing.generate_and_publish(spark, sf001, n=500)
    decoded = records.select("offset", "key", "timestamp", decode_envelope(F.col("value")).alias("m"))
    msgs = {r.id: r for r in publishing.generate_messages_table(spark, sf001, n=500).collect()}
    rows = decoded.collect()
    assert len(rows) == 500
    for r in rows:
        m = msgs[r.offset]
        assert r.key == m.message_type == r.m.message_type
        assert r.m.generator_name == m.generator_name
        assert np.float32(r.m.business_value) == np.float32(m.business_value)
        assert r.timestamp == m.event_time


def test_native_watermark_equals_exact_rule_with_one_record_per_batch(spark, tmp_path):
    # Made-up records; each micro-batch holds one record.
    rows = [
        ("TYPE1", 1000, "1.5"), ("TYPE2", 2000, "2.0"), ("TYPE1", 4999, "2.5"), ("TYPE1", 3000, "0.25"),
        ("TYPE2", 5000, "4.0"), ("TYPE1", 4000, "8.0"), ("TYPE2", 9999, "0.5"), ("TYPE3", 21000, "1.0"),
    ]
    src = tmp_path / "src"
    src.mkdir()
    reg = registry_df(spark)
    schema = pa.schema(
        [("key", pa.string()), ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")),
         ("partition", pa.int32()), ("offset", pa.int64())]
    )
    for i, (key, ms, v) in enumerate(rows):
        table = pa.table(
            [[key], [payload(mtype=f'"{key}"', value=v)], [at(ms)], [0], [i]], schema=schema
        )
        path = f"{src}/r-{i:02d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = read_log_stream(spark, str(src), max_files_per_trigger=1)
    totals = jobs.micro_batch_window_totals(stream, reg)
    q = (
        totals.writeStream.format("memory").queryName("one_per_batch").outputMode("append")
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    time.sleep(0.1)
    got = {(r.key, r.window_start): r.total_value for r in spark.sql("SELECT * FROM one_per_batch").collect()}
    exact = {
        (r.key, r.window_start): r.total_value
        for r in replay(records_df(spark, [(k, payload(mtype=f'"{k}"', value=v), ms, 0, i) for i, (k, ms, v) in enumerate(rows)]), reg, land="none").final_totals().collect()
    }
    assert got == exact


@pytest.mark.parametrize(
    "value,text",
    [(4.25, "4.25"), (0.00089, "0.00089"), (-2.0, "-2"), (100.0, "100"), (12345678.5, "12345678.5"),
     (8.799276351928711, "8.799276351928711"), (0.0, "0"), (-0.5, "-0.5"),
     (0.0063735246658325195, "0.0063735246658325195"), (1e-8, "0.00000001"), (-1.5e-5, "-0.000015"),
     (1e7, "10000000"), (1.2345678e7, "12345678"), (123456789.125, "123456789.125"), (1e22, "10000000000000000000000")],
)
def test_plain_decimal(spark, value, text):
    from eventide.sources.results import plain_decimal

    got = spark.createDataFrame([(value,)], "v double").select(plain_decimal(F.col("v")).alias("t")).first().t
    assert got == text
    assert float(got) == value
