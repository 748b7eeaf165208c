"""Sinks for window results: tables, text lines and keyed JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json_codec import encode_total
from eventide.sources.files import write_once

LINE_SEPARATOR = " = "


def plain_decimal(value: Column) -> Column:
    """A double as positional decimal text with exactly the digits of its
    shortest round-trip form (no exponent, no trailing zeros), e.g.
    ``0.0063735246658325195``, ``12345678.5`` or ``-2``."""
    text = value.cast("double").cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, parts, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(text, parts, 4).cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n))
    mixed = F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2))
    scientific = F.when(exp < 0, small).when(n <= exp + 1, whole).otherwise(mixed)
    positional = F.regexp_replace(text, r"\.0$", "")
    return F.when(text.rlike(parts), scientific).otherwise(positional)


def result_line(key: Column, total: Column) -> Column:
    """``<key> = <total>``: the record key unchanged, then the total as a
    plain decimal number that reads back to the same double."""
    return F.concat(key, F.lit(LINE_SEPARATOR), plain_decimal(total))


def result_lines(totals: DataFrame) -> DataFrame:
    """One ``line`` per total, without window bounds, as a log line."""
    return totals.select(result_line(F.col("key"), F.col("total_value")).alias("line"))


def total_records(totals: DataFrame) -> DataFrame:
    """Keyed JSON records carrying ``{"totalValue": ...}`` per window total."""
    return totals.select(
        "key",
        "window_start",
        "window_end",
        encode_total(F.col("total_value")).alias("value"),
    )


def write_lines_once(totals: DataFrame, path: str) -> bool:
    """Write result lines to a text folder, once."""
    return write_once(result_lines(totals), path, lambda w: w.text(path), fmt="text")


def write_table_once(df: DataFrame, path: str, keys: list[str] | None = None) -> bool:
    """Write a Parquet table folder, once."""
    return write_once(df, path, lambda w: w.parquet(path), keys)
