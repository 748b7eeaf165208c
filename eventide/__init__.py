"""eventide: event-time analytics for keyed JSON message logs on Apache Spark.

The library reads a log of keyed JSON records (from Kafka, Parquet or JSON
files), validates and decodes them, sets bad records aside with a reason,
and totals ``businessValue`` per record key in tumbling event-time windows.
Lateness is judged record by record against each log partition's stream
time, and every closed window is reported exactly once.  The producing side
(generate, key, encode and publish messages) is covered as well.

Everything is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a laptop and on a large cluster.
"""

from eventide.schemas import (
    ENVELOPE_FIELDS,
    MESSAGE_COLUMNS,
    RECORD_SCHEMA,
    REJECT_REASONS,
)

__version__ = "0.1.0"

__all__ = ["ENVELOPE_FIELDS", "MESSAGE_COLUMNS", "RECORD_SCHEMA", "REJECT_REASONS", "__version__"]
