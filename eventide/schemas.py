"""Declared schemas and fixed vocabularies of the message log.

Schemas are always declared, never inferred: a log source hands over
``key``/``value`` text plus position metadata, and everything typed is
derived from the JSON payload by :mod:`eventide.operators.validate`.
"""

from pyspark.sql import types as T

# One record of the message log, as a log source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# One accepted, decoded message with its log position.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("generator_name", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("business_value", T.FloatType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# A record set aside, with the first reason that applies.
REJECTED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())]
)
REJECTED_COLUMNS = [f.name for f in REJECTED_SCHEMA.fields]

# A total per record key and window.
WINDOW_TOTAL_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)
WINDOW_TOTAL_COLUMNS = [f.name for f in WINDOW_TOTAL_SCHEMA.fields]

# The outbox of typed messages waiting to be published.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("generator_name", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("business_value", T.FloatType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("type_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("commit_metadata", T.StringType()),
    ]
)

# JSON field names of the payload.  The envelope has exactly one field,
# messageData, holding exactly the three message fields.
ENVELOPE_FIELD = "messageData"
ENVELOPE_FIELDS = ["generatorName", "messageType", "businessValue"]
TOTAL_FIELD = "totalValue"

# Reasons for setting a record aside, in priority order: the first that
# applies is the one reported.
REJECT_REASONS = [
    "null_key",
    "bad_timestamp",
    "empty_payload",
    "malformed_json",
    "unknown_field",
    "missing_message",
    "unknown_type",
    "bad_value",
]

# Defaults: 5 s tumbling windows, three producers.
DEFAULT_WINDOW = "5 seconds"
DEFAULT_PRODUCERS = 3
