"""Randomly built payloads: Spark's classification agrees with the
record-by-record Python model.  All payloads are made up for the test."""

import json

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute_force import classify
from eventide.operators.validate import classify_records
from rows import TYPES, records_df, registry_df

names = st.one_of(st.none(), st.text(max_size=12), st.integers(-5, 5), st.booleans())
types = st.one_of(st.none(), st.sampled_from(TYPES + ["type1", " TYPE2", "TYPE9"]), st.integers(0, 9))
values = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.integers(-10**6, 10**6),
    st.sampled_from(["1.5", "abc", "NaN"]),
    st.sampled_from([1e39, -3.5e41, 1e-40]),
)
inner = st.fixed_dictionaries(
    {},
    optional={"generatorName": names, "messageType": types, "businessValue": values, "extra": st.integers(0, 3)},
)
outer = st.one_of(
    st.fixed_dictionaries({"messageData": st.one_of(st.none(), inner, st.just("x"))}),
    st.fixed_dictionaries({"messageData": inner, "traceId": st.text(max_size=4)}),
    inner,
)
docs = st.tuples(
    outer,
    st.sampled_from(["", " ", "\n", " trailing", "}", "]"]),
    st.sampled_from(["", "  ", "\t"]),
    st.booleans(),
)


def render(doc, tail, lead, compact):
    sep = (",", ":") if compact else (", ", ": ")
    return lead + json.dumps(doc, separators=sep, ensure_ascii=False) + tail


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(docs, min_size=1, max_size=40))
def test_spark_agrees_with_python_model(spark, batch):
    payloads = [render(*d) for d in batch]
    rows = [("TYPE1", p, 1000, 0, i) for i, p in enumerate(payloads)]
    got = {r.offset: r for r in classify_records(records_df(spark, rows), registry_df(spark)).collect()}
    for i, p in enumerate(payloads):
        reason, name, mtype, value = classify("TYPE1", p, 1000 * 1000, set(TYPES))
        assert got[i].reject_reason == reason, p
        if reason is None:
            assert got[i].generator_name == name, p
            assert got[i].message_type == (None if mtype is None else str(mtype)), p
            assert np.float32(got[i].business_value) == value, p
