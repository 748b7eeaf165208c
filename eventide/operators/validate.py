"""Decode, validate and classify log records.

Every record gets exactly one outcome: accepted (``reject_reason`` null)
with its decoded message fields, or rejected with the first reason that
applies, in this order:

=================  ==========================================================
null_key           the record key is null
bad_timestamp      the timestamp is null or before 1970 (an invalid event time)
empty_payload      the value is null or only white space
malformed_json     not one strict JSON object (single quotes, NaN/Infinity
                   tokens, arrays, the text ``null``, cut-off text), a
                   ``messageData`` that is not an object, a ``businessValue``
                   that is not a number, or a ``generatorName`` that is not a
                   string; text after the complete object is ignored
unknown_field      a top-level field other than ``messageData``, or an inner
                   field other than ``generatorName``, ``messageType``,
                   ``businessValue``
missing_message    ``messageData`` absent or null
unknown_type       ``messageType`` present, not null and not a registered
                   type name (exact match: case and spaces count)
bad_value          ``businessValue`` absent, null, or beyond 32-bit float range
=================  ==========================================================

The whole decision is a chain of Spark SQL expressions, so it runs map-side
in whole-stage code, on batch and streaming input alike.  Plain envelopes are
read by one pattern; every other payload takes one VARIANT parse.  The registry of type names is joined by broadcast
after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_codec as J
from eventide.operators.joins import broadcast_if_small
from eventide.schemas import (
    ENVELOPE_FIELD,
    ENVELOPE_FIELDS,
    MESSAGE_COLUMNS,
    RECORD_COLUMNS,
    REJECTED_COLUMNS,
)

# A registry larger than this is joined without a broadcast hint.
REGISTRY_BROADCAST_ROWS = 100_000

CLASSIFIED_COLUMNS = RECORD_COLUMNS + [
    "reject_reason",
    "event_time",
    "generator_name",
    "message_type",
    "business_value",
]


def assign_event_time(timestamp: Column) -> Column:
    """Event time is the record timestamp (the producer's clock at send).
    Null or pre-1970 timestamps are not valid event times; the caller
    rejects them as ``bad_timestamp``."""
    return F.when(timestamp.isNotNull() & (F.unix_micros(timestamp) >= 0), timestamp)


def registered_type_names(registry: DataFrame) -> DataFrame:
    """Distinct registered type names, flagged for a lookup join."""
    names = registry.select(F.col("type_name").alias("_type_name")).where(F.col("_type_name").isNotNull())
    names = names.dropDuplicates(["_type_name"]).withColumn("_registered", F.lit(True))
    return broadcast_if_small(names, REGISTRY_BROADCAST_ROWS)


def classify_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the decoded message columns to each record.

    Output columns: the five record columns, ``reject_reason`` (null when
    accepted), ``event_time`` (the record timestamp), ``generator_name``,
    ``message_type`` and ``business_value`` (the JSON number rounded once to
    the nearest 32-bit float).  Decoded columns are only meaningful for
    accepted records.  Works on batch and streaming DataFrames.
    """
    c = F.col
    df = records.select(*RECORD_COLUMNS, J.written_fields(c("value")).alias("_written"))
    df = df.select(*RECORD_COLUMNS, J.plain_fields(c("value"), c("_written")).alias("_plain"))
    is_plain = c("_plain").isNotNull()
    df = df.select(*RECORD_COLUMNS, "_plain", F.when(~is_plain, J.parse_document(c("value"))).alias("_doc"))
    df = df.select("*", J.top_fields(c("_doc")).alias("_top"))
    df = df.select("*", c("_top").getItem(ENVELOPE_FIELD).alias("_md"))
    df = df.select("*", J.message_fields(c("_md")).alias("_fields"))
    name_f, type_f, value_f = ENVELOPE_FIELDS
    name, kind, number = (c("_plain").getItem(i) for i in range(3))
    df = df.select(
        *RECORD_COLUMNS,
        is_plain.alias("_is_plain"),
        "_doc",
        "_top",
        "_md",
        "_fields",
        J.field_type(c("_fields"), name_f).alias("_name_type"),
        J.field_type(c("_fields"), type_f).alias("_type_type"),
        J.field_type(c("_fields"), value_f).alias("_value_type"),
        F.when(is_plain, J.plain_text(name)).otherwise(J.variant_string(c("_fields").getItem(name_f))).alias("generator_name"),
        F.when(is_plain, J.plain_text(kind)).otherwise(J.variant_string(c("_fields").getItem(type_f))).alias("message_type"),
        F.when(is_plain, J.plain_float(number)).otherwise(J.variant_float(c("_fields").getItem(value_f))).alias("business_value"),
    )
    names = registered_type_names(registry)
    df = df.join(names, df["message_type"] == names["_type_name"], "left")

    parsed = ~c("_is_plain")
    md_is_null = c("_md").isNull() | F.is_variant_null(c("_md"))
    extra_top = F.size(F.array_except(F.map_keys(c("_top")), F.array(F.lit(ENVELOPE_FIELD)))) > 0
    extra_inner = c("_fields").isNotNull() & (
        F.size(F.array_except(F.map_keys(c("_fields")), F.array(*[F.lit(f) for f in ENVELOPE_FIELDS]))) > 0
    )
    malformed = (
        c("_doc").isNull()
        | c("_top").isNull()
        | (~md_is_null & c("_fields").isNull())
        | (c("_name_type").isNotNull() & ~c("_name_type").isin("STRING", "VOID"))
        | (c("_value_type").isNotNull() & (c("_value_type") != "VOID") & ~J.is_number_type(c("_value_type")))
    )
    has_type = c("_is_plain") | (c("_type_type").isNotNull() & (c("_type_type") != "VOID"))
    unknown_type = has_type & ~F.coalesce(c("_registered"), F.lit(False))
    bad_value = (
        c("business_value").isNull()
        | (c("business_value") == F.lit(float("inf")))
        | (c("business_value") == F.lit(float("-inf")))
    )
    reason = (
        F.when(c("key").isNull(), F.lit("null_key"))
        .when(c("timestamp").isNull() | (F.unix_micros(c("timestamp")) < 0), F.lit("bad_timestamp"))
        .when(parsed & (c("value").isNull() | c("value").rlike(r"^\s*$")), F.lit("empty_payload"))
        .when(parsed & malformed, F.lit("malformed_json"))
        .when(parsed & (extra_top | extra_inner), F.lit("unknown_field"))
        .when(parsed & md_is_null, F.lit("missing_message"))
        .when(unknown_type, F.lit("unknown_type"))
        .when(bad_value, F.lit("bad_value"))
    )
    return df.select(
        *RECORD_COLUMNS,
        reason.alias("reject_reason"),
        assign_event_time(c("timestamp")).alias("event_time"),
        "generator_name",
        "message_type",
        "business_value",
    )


def accepted_messages(classified: DataFrame) -> DataFrame:
    """Accepted records as flat typed messages (copies not yet removed)."""
    return classified.where(F.col("reject_reason").isNull()).select(*MESSAGE_COLUMNS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason (copies not yet removed)."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*REJECTED_COLUMNS)
