"""Small hand-built log rows for tests.  All payloads, names and keys here
are made up for the tests."""

import datetime as dt

from eventide.schemas import RECORD_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
VALID = '{"messageData":{"generatorName":"Generator 1","messageType":"TYPE1","businessValue":1.5}}'
TYPES = ["TYPE1", "TYPE2", "TYPE3", "TYPE4", "TYPE5"]


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def payload(name='"Generator 1"', mtype='"TYPE1"', value="1.5", extra_inner="", extra_outer=""):
    return (
        '{"messageData":{"generatorName":%s,"messageType":%s,"businessValue":%s%s}%s}'
        % (name, mtype, value, extra_inner, extra_outer)
    )


def records_df(spark, rows):
    """rows: (key, value, ms or None or datetime, partition, offset)."""
    out = []
    for key, value, ts, part, off in rows:
        if isinstance(ts, int):
            ts = at(ts)
        out.append((key, value, ts, part, off))
    return spark.createDataFrame(out, RECORD_SCHEMA)


def registry_df(spark, names=TYPES):
    return spark.createDataFrame(
        [(n, i, f"type {n}", EPOCH) for i, n in enumerate(names)],
        "type_name string, ordinal int, description string, registered_at timestamp",
    )
