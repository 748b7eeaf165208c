"""Decoding and validation: each payload case gets the right outcome."""

import pytest
from pyspark.sql import functions as F

from eventide.functions import json_codec as J
from eventide.operators.validate import classify_records
from rows import VALID, payload, records_df, registry_df

CASES = [
    ("valid", "TYPE1", VALID, 0, None),
    ("cut off", "TYPE1", VALID[:-2], 0, "malformed_json"),
    ("not json", "TYPE1", "not json", 0, "malformed_json"),
    ("empty", "TYPE1", "", 0, "empty_payload"),
    ("blank", "TYPE1", "  \t ", 0, "empty_payload"),
    ("sql null", "TYPE1", None, 0, "empty_payload"),
    ("text null", "TYPE1", "null", 0, "malformed_json"),
    ("empty object", "TYPE1", "{}", 0, "missing_message"),
    ("null message", "TYPE1", '{"messageData":null}', 0, "missing_message"),
    ("unknown type", "TYPE1", payload(mtype='"TYPE9"'), 0, "unknown_type"),
    ("lower case type", "TYPE1", payload(mtype='"type1"'), 0, "unknown_type"),
    ("padded type", "TYPE1", payload(mtype='" TYPE1"'), 0, "unknown_type"),
    ("extra inner field", "TYPE1", payload(extra_inner=',"priority":4'), 0, "unknown_field"),
    ("extra outer field", "TYPE1", payload(extra_outer=',"traceId":"x"'), 0, "unknown_field"),
    ("bare message", "TYPE1", '{"generatorName":"G","messageType":"TYPE1","businessValue":1}', 0, "unknown_field"),
    ("value null", "TYPE1", payload(value="null"), 0, "bad_value"),
    ("value absent", "TYPE1", '{"messageData":{"generatorName":"G","messageType":"TYPE1"}}', 0, "bad_value"),
    ("value text", "TYPE1", payload(value='"abc"'), 0, "malformed_json"),
    ("whole number", "TYPE1", payload(value="2"), 0, None),
    ("type null", "TYPE1", payload(mtype="null"), 0, None),
    ("quoted number", "TYPE1", payload(value='"1.5"'), 0, "malformed_json"),
    ("numeric type", "TYPE1", payload(mtype="0"), 0, "unknown_type"),
    ("single quotes", "TYPE1", VALID.replace('"', "'"), 0, "malformed_json"),
    ("NaN token", "TYPE1", payload(value="NaN"), 0, "malformed_json"),
    ("Infinity token", "TYPE1", payload(value="-Infinity"), 0, "malformed_json"),
    ("trailing text", "TYPE1", VALID + " trailing", 0, None),
    ("extra brace", "TYPE1", VALID + "}", 0, None),
    ("array", "TYPE1", "[" + VALID + "]", 0, "malformed_json"),
    ("negative", "TYPE1", payload(value="-42.25"), 0, None),
    ("quoted NaN", "TYPE1", payload(value='"NaN"'), 0, "malformed_json"),
    ("beyond float", "TYPE1", payload(value="1e60"), 0, "bad_value"),
    ("beyond float negative", "TYPE1", payload(value="-3.5e41"), 0, "bad_value"),
    ("numeric name", "TYPE1", payload(name="5"), 0, "malformed_json"),
    ("null name", "TYPE1", payload(name="null"), 0, None),
    ("message not object", "TYPE1", '{"messageData":"x"}', 0, "malformed_json"),
    ("repeated field", "TYPE1", '{"messageData":{"generatorName":"G","generatorName":"H","messageType":"TYPE1","businessValue":1}}', 0, "malformed_json"),
    ("null key", None, VALID, 0, "null_key"),
    ("null key beats bad json", None, "not json", 0, "null_key"),
    ("null timestamp", "TYPE1", VALID, None, "bad_timestamp"),
    ("negative timestamp", "TYPE1", VALID, -1704067200001, "bad_timestamp"),
    ("key differs from type", "TYPE2", VALID, 0, None),
    ("extra field beats bad value", "TYPE1", payload(value="null", extra_inner=',"x":1'), 0, "unknown_field"),
    ("bad json beats extra field", "TYPE1", payload(value='"1"', extra_inner=',"x":1'), 0, "malformed_json"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(key, value, ts, 0, i) for i, (_, key, value, ts, _) in enumerate(CASES)]
    df = classify_records(records_df(spark, rows), registry_df(spark))
    return {r.offset: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(classified, i):
    assert classified[i].reject_reason == CASES[i][4]


def test_decoded_fields(classified):
    names = [c[0] for c in CASES]
    whole = classified[names.index("whole number")]
    assert whole.business_value == 2.0
    typeless = classified[names.index("type null")]
    assert typeless.message_type is None and typeless.key == "TYPE1"
    negative = classified[names.index("negative")]
    assert negative.business_value == -42.25
    mismatch = classified[names.index("key differs from type")]
    assert mismatch.key == "TYPE2" and mismatch.message_type == "TYPE1"


def test_unicode_names_and_escapes(spark):
    # Made-up producer names, one written raw and one with \u escapes.
    raw = '{"messageData":{"generatorName":"Générateur 104","messageType":"TYPE1","businessValue":1}}'
    esc = '{"messageData":{"generatorName":"\\u751f\\u6210\\u5668 105","messageType":"TYPE1","businessValue":1}}'
    df = classify_records(records_df(spark, [("TYPE1", raw, 0, 0, 0), ("TYPE1", esc, 0, 0, 1)]), registry_df(spark))
    got = {r.offset: r.generator_name for r in df.collect()}
    assert got == {0: "Générateur 104", 1: "生成器 105"}


def test_plain_envelopes_are_read_without_a_document_and_give_the_same(spark):
    def envelope(*fields, gap=""):
        return '{"messageData":' + gap + "{" + f",{gap}".join(f'"{name}":{gap}{value}' for name, value in fields) + "}}"

    name, kind = ("generatorName", '"生成器 1"'), ("messageType", '"TYPE1"')
    numbers = ["3.6363955", "-0", "-0.0", "16777217", "16777217.0000000001", "999999999999999999", "0.30000001192092896", "-7.25"]
    plain = [envelope(("businessValue", n), kind, name, gap=" " * (i % 2)) for i, n in enumerate(numbers)]
    plain += [envelope(("generatorName", '""'), ("businessValue", "1"), ("messageType", '"other"'))]
    value = ("businessValue", "1")
    others = [envelope(kind, kind, value), envelope(name, name, value), envelope(name, value, value), envelope(name, kind)]
    others += [envelope(name, kind, ("businessValue", n)) for n in ("01", "1.", "1e2", "null", '"1"')]
    others += [envelope(("generatorName", r'"a\"b"'), kind, value), envelope(name, kind, value)[:-1], '"a"\n"TYPE1"\n3']
    texts = plain + others
    df = records_df(spark, [("k", text, 0, 0, i) for i, text in enumerate(texts)])
    read = J.plain_fields(F.col("value"), J.written_fields(F.col("value"))).isNotNull()
    assert [r[0] for r in df.orderBy("offset").select(read).collect()] == [True] * len(plain) + [False] * len(others)
    # With a space in front, the same text is parsed as a document.
    columns = ["offset", "reject_reason", "generator_name", "message_type", F.hex(F.col("business_value").cast("string"))]
    found, parsed = (
        classify_records(rows, registry_df(spark)).orderBy("offset").select(*columns).collect()
        for rows in (df, df.withColumn("value", F.concat(F.lit(" "), "value")))
    )
    assert found == parsed
