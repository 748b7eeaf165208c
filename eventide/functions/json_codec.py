"""JSON encoding and strict decoding of message payloads as Spark columns.

Encoding uses ``to_json`` with nulls written out, so every payload has the
same fields.  Decoding parses the text once into a VARIANT, which keeps the
JSON type of every value; that is what strict decoding needs (a quoted
number is not a number, a number is not a name) and what ``from_json``
cannot tell apart.  Everything stays inside the JVM: no Python per row.
Plain envelopes are read by one pattern instead, which takes a fraction of the time and gives the same fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE_FIELD, ENVELOPE_FIELDS, TOTAL_FIELD

_WRITE_NULLS = {"ignoreNullFields": "false"}
_TEXT = r'("[^"\\\x00-\x1f]{0,999}+")'
_NUMBER = r"(-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?)"
_FIELD = "|".join(f'"{name}": ?{kind}' for name, kind in zip(ENVELOPE_FIELDS, (_TEXT, _TEXT, _NUMBER)))
_PLAIN_ENVELOPE = rf'^\{{"{ENVELOPE_FIELD}": ?\{{(?:(?:{_FIELD})(?:, ?(?=")|(?=\}}))){{3}}\}}\}}\z'


def message_struct(generator_name: Column, message_type: Column, business_value: Column) -> Column:
    """The inner message object, fields in the producer's order."""
    return F.struct(
        generator_name.cast("string").alias(ENVELOPE_FIELDS[0]),
        message_type.cast("string").alias(ENVELOPE_FIELDS[1]),
        business_value.cast("float").alias(ENVELOPE_FIELDS[2]),
    )


def encode_message(generator_name: Column, message_type: Column, business_value: Column) -> Column:
    """Bare message JSON: ``{"generatorName":..,"messageType":..,"businessValue":..}``."""
    return F.to_json(message_struct(generator_name, message_type, business_value), _WRITE_NULLS)


def encode_envelope(generator_name: Column, message_type: Column, business_value: Column) -> Column:
    """Envelope JSON ``{"messageData":{...}}`` with nulls written as JSON null.

    A finite value is written as a number that reads back to the same
    32-bit float; NaN and the infinities are written as the strings
    ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
    """
    inner = message_struct(generator_name, message_type, business_value)
    return F.to_json(F.struct(inner.alias(ENVELOPE_FIELD)), _WRITE_NULLS)


def encode_total(total_value: Column) -> Column:
    """Total JSON ``{"totalValue": <number>}``."""
    return F.to_json(F.struct(total_value.cast("double").alias(TOTAL_FIELD)), _WRITE_NULLS)


def written_fields(value: Column) -> Column:
    """The fields of a plain envelope as they are written, one a line; any other text unchanged.

    An envelope is plain if it holds two texts without escapes and a number without exponent, in any order, with
    no white space but single spaces after colons and commas.
    """
    return F.regexp_replace(value, F.lit(_PLAIN_ENVELOPE), F.lit("$1\n$2\n$3"))


def plain_fields(value: Column, written: Column) -> Column:
    """``[generator name, message type, business value]`` of a plain envelope, given its :func:`written_fields`.

    Null for all other texts, valid or not; :func:`parse_document` tells those apart.  A field that is there
    twice leaves the line of another one empty.
    """
    is_whole = ~(written.startswith("\n") | written.contains("\n\n") | written.endswith("\n"))
    return F.when((written != value) & is_whole, F.split(written, "\n"))


def plain_text(written: Column) -> Column:
    """A text field without its quotes."""
    return F.btrim(written, F.lit('"'))


def plain_float(written: Column) -> Column:
    """A number field rounded once to the nearest 32-bit float.  Adding zero turns -0 into 0, as a parsed document has it."""
    return written.cast("float") + F.lit(0.0).cast("float")


def parse_document(value: Column) -> Column:
    """Parse JSON text once into a VARIANT; null when the text is not JSON.

    Text after the first complete JSON value is ignored, as a streaming JSON
    reader does.  Single quotes, ``NaN``/``Infinity`` tokens, repeated field
    names and cut-off text make the document unreadable.
    """
    return F.try_parse_json(value)


def top_fields(doc: Column) -> Column:
    """Top-level fields of a parsed document as a map; null unless an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def message_fields(md: Column) -> Column:
    """Fields of the inner message as a map; null unless an object."""
    return F.try_variant_get(md, "$", "map<string,variant>")


def field_type(fields: Column, name: str) -> Column:
    """JSON type of one field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, or VOID for JSON null; SQL null when absent."""
    return F.schema_of_variant(fields.getItem(name))


def is_number_type(type_name: Column) -> Column:
    """Whether a JSON type name from :func:`field_type` is a number."""
    numbers = type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
    return numbers | type_name.startswith("DECIMAL")


def variant_string(v: Column) -> Column:
    """A JSON scalar as text, escapes resolved; null for JSON null."""
    return F.try_variant_get(v, "$", "string")


def variant_float(v: Column) -> Column:
    """A JSON number rounded once to the nearest 32-bit float."""
    return F.try_variant_get(v, "$", "float")


def decode_message(value: Column) -> Column:
    """Bare message JSON to ``struct<generator_name, message_type,
    business_value>`` (fields null when absent or of another JSON type)."""
    doc = parse_document(value)
    return F.struct(
        F.try_variant_get(doc, "$.generatorName", "string").alias("generator_name"),
        F.try_variant_get(doc, "$.messageType", "string").alias("message_type"),
        F.try_variant_get(doc, "$.businessValue", "float").alias("business_value"),
    )


def decode_envelope(value: Column) -> Column:
    """Envelope JSON to the same struct as :func:`decode_message`, without
    validation (see :func:`eventide.operators.validate.classify_records`
    for the strict checks)."""
    doc = parse_document(value)
    return F.struct(
        F.try_variant_get(doc, "$.messageData.generatorName", "string").alias("generator_name"),
        F.try_variant_get(doc, "$.messageData.messageType", "string").alias("message_type"),
        F.try_variant_get(doc, "$.messageData.businessValue", "float").alias("business_value"),
    )


def decode_total(value: Column) -> Column:
    """``totalValue`` of a total JSON payload as a double (null if absent)."""
    return F.try_variant_get(F.try_parse_json(value), f"$.{TOTAL_FIELD}", "double")
