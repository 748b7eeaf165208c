"""Replay of a finite message log under the streaming rules.

This is the heart of the library: the result a per-record streaming
consumer would produce, computed as one declarative Spark plan.

1. classify every record (accepted, or rejected with a reason) and land
   the result once as a Parquet table under ``spark.checkpoint.dir``: the
   JSON is parsed once, later steps read narrow columns, and the lineage
   is cut there, so a lost executor never re-parses the log;
2. remove copies of a record and attach per-partition stream time, in one
   shuffle on ``(partition, offset chunk)``;
3. assign tumbling windows and mark late records;
4. closing time = the smallest final stream time over partitions, a scalar
   subquery; windows ending at or before it are closed.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import after
from eventide.operators import aggregates as A
from eventide.operators.prefix import DEFAULT_CHUNK_SIZE
from eventide.operators.stream_time import StreamTimes, assign_stream_time, mark_late
from eventide.operators.validate import classify_records
from eventide.schemas import DEFAULT_WINDOW, MESSAGE_COLUMNS, RECORD_SCHEMA, REJECTED_COLUMNS
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.files import write_once

# How a replay keeps its classified records: written to Parquet (batch
# jobs), cached (one micro-batch) or recomputed on use.
LAND_PARQUET = "parquet"
LAND_CACHE = "cache"
LAND_NONE = "none"


# Schema of a landed classified log (see :meth:`Replay.landed`).
LANDED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("reject_reason", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("generator_name", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("business_value", T.FloatType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


@dataclass
class Replay:
    """Lazily built views of one log replay; nothing runs until an action."""

    records: DataFrame | None
    registry: DataFrame | None
    window: object = DEFAULT_WINDOW
    grace: object = "0 seconds"  # how long a window waits for late records before it closes
    chunk_size: int = DEFAULT_CHUNK_SIZE
    initial_stream_time: DataFrame | None = None
    land: str = LAND_PARQUET
    work_dir: str | None = None

    @cached_property
    def classified(self) -> DataFrame:
        """Every input row with ``reject_reason`` and decoded fields (lazy).

        The payload text is kept only for rejected rows (the quarantine
        needs it); accepted rows carry their decoded fields instead.
        """
        c = F.col
        df = classify_records(self.records, self.registry)
        df = df.withColumn("value", F.when(c("reject_reason").isNotNull(), c("value")))
        return df.withColumn("accepted", c("reject_reason").isNull())

    @cached_property
    def landed(self) -> DataFrame:
        """:attr:`classified`, materialized once per the ``land`` mode.

        Plans that read the classified log more than once (stream time has
        two branches and a scalar subquery) read it from here, so the JSON
        is parsed once; single-pass views read :attr:`classified` directly
        unless the replay was landed already.
        """
        df = self.classified
        if self.land == LAND_PARQUET:
            spark = self.records.sparkSession
            path = self.work_dir or new_work_folder(spark, "classified")
            write_once(df, path, lambda w: w.partitionBy("accepted").parquet(path), keys=["partition", "offset"])
            return spark.read.schema(df.schema).parquet(path)
        if self.land == LAND_CACHE:
            return df.cache()
        return df

    @classmethod
    def from_landed(cls, spark: SparkSession, path: str, window=DEFAULT_WINDOW, **kwargs) -> "Replay":
        """A replay over a classified log landed earlier (see :func:`land_log`):
        reports read it directly, with no decoding."""
        rp = cls(None, None, window, **kwargs)
        landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
        rp.__dict__["classified"] = landed
        rp.__dict__["landed"] = landed
        return rp

    def with_rules(self, **rules) -> "Replay":
        """The same landed records under another ``window`` or ``grace``."""
        if all(getattr(self, name) == value for name, value in rules.items()):
            return self
        rp = dataclasses.replace(self, **rules)
        rp.__dict__["classified"] = rp.__dict__["landed"] = self.landed
        return rp

    def without(self, withdrawn: Column) -> "Replay":
        """The same log as if the accepted records that match had never been in it."""
        rp = dataclasses.replace(self)
        rows = self.landed.where(~(F.col("accepted") & F.coalesce(withdrawn, F.lit(False))))
        rp.__dict__["classified"] = rp.__dict__["landed"] = rows
        return rp

    def materialize(self) -> "Replay":
        """Land the classified log now, so every later view reads it."""
        _ = self.landed
        return self

    def _rows(self) -> DataFrame:
        return self.__dict__["landed"] if "landed" in self.__dict__ else self.classified

    @cached_property
    def rejected(self) -> DataFrame:
        """One row per rejected (partition, offset), record columns + reason."""
        # Rows repeating a (partition, offset) are identical copies, so a
        # hash distinct removes them without sorting.
        return self._rows().where(~F.col("accepted")).select(*REJECTED_COLUMNS).distinct()

    @cached_property
    def accepted(self) -> DataFrame:
        """One row per accepted (partition, offset), flat message columns."""
        return self._rows().where(F.col("accepted")).select(*MESSAGE_COLUMNS).distinct()

    @cached_property
    def stream_times(self) -> StreamTimes:
        return assign_stream_time(
            self.landed.where(F.col("accepted")).select(*MESSAGE_COLUMNS),
            initial=self.initial_stream_time,
            chunk_size=self.chunk_size,
        )

    @cached_property
    def timed(self) -> DataFrame:
        """Accepted records (one per partition, offset) with ``window_start``,
        ``window_end``, ``prev_stream_time``, ``stream_time``, ``is_late``."""
        return mark_late(self.stream_times.records, self.window, self.grace)

    def closing_time(self) -> Column:
        return self.stream_times.closing_time()

    @cached_property
    def kept(self) -> DataFrame:
        """Accepted records that are not late, with window columns."""
        return self.timed.where(~F.col("is_late"))

    @cached_property
    def late(self) -> DataFrame:
        return self.timed.where(F.col("is_late"))

    def closed_kept(self) -> DataFrame:
        return self.kept.where(after(F.col("window_end"), self.grace) <= self.closing_time())

    def open_kept(self) -> DataFrame:
        return self.kept.where(after(F.col("window_end"), self.grace) > self.closing_time())

    def final_totals(self) -> DataFrame:
        """Closed windows: ``key, window_start, window_end, total_value``."""
        return A.window_totals(self.closed_kept())

    def open_totals(self) -> DataFrame:
        return A.window_totals(self.open_kept())


# What a report reads: a tables folder, or a replay shared with other reports.
LogSource = str | Replay


def land_log(records: DataFrame, registry: DataFrame, path: str) -> str:
    """Classify the log once and land it at ``path`` (written once), so any
    number of reports can run from it with :meth:`Replay.from_landed`."""
    Replay(records, registry, land=LAND_PARQUET, work_dir=path).materialize()
    return path


def log_replay(spark: SparkSession, log: LogSource, window=DEFAULT_WINDOW) -> Replay:
    """The replay a report runs on: of the log in a tables folder, or a given one, whose records are then
    decoded once for all reports."""
    if isinstance(log, Replay):
        return log.with_rules(window=window)
    return replay(tables.records_to_decode(spark, log), tables.registry(spark, log), window)


def replay(records: DataFrame, registry: DataFrame, window=DEFAULT_WINDOW, **kwargs) -> Replay:
    return Replay(records, registry, window, **kwargs)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names),
# used to test the plans.  ``CLASSIFIED_RECORDS_SQL`` classifies every distinct
# record.  DuckDB's JSON reader is looser than the rules, so the checks are
# explicit: text after the first complete object is cut off by finding the
# shortest valid prefix, unquoted NaN/Infinity and repeated field names are
# malformed.
CLASSIFIED_RECORDS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") key, value, "timestamp", "partition", "offset"
  FROM topic_records
),
trimmed AS (
  SELECT *, ltrim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM recs
),
cut AS (
  SELECT *,
    CASE WHEN value IS NULL OR NOT starts_with(t, '{') THEN NULL
         WHEN json_valid(t) THEN length(t)
         ELSE list_filter(range(1, length(t) + 1),
                          lambda i: substr(t, i, 1) = '}' AND json_valid(substr(t, 1, i)))[1]
    END AS doc_len
  FROM trimmed
),
docs AS (
  SELECT *, CASE WHEN doc_len IS NOT NULL THEN substr(t, 1, doc_len)::JSON END AS j FROM cut
),
fields AS (
  SELECT *,
    json_keys(j) AS top_keys,
    json_type(j, '$.messageData') AS md_type,
    CASE WHEN json_type(j, '$.messageData') = 'OBJECT' THEN json_keys(j, '$.messageData') END AS inner_keys,
    json_type(j, '$.messageData.generatorName') AS gn_type,
    json_type(j, '$.messageData.messageType') AS mt_type,
    json_type(j, '$.messageData.businessValue') AS bv_type,
    json_extract_string(j, '$.messageData.generatorName') AS gn,
    json_extract_string(j, '$.messageData.messageType') AS mt,
    json_extract_string(j, '$.messageData.businessValue') AS bv_text
  FROM docs
)
SELECT key, value, "timestamp", "partition", "offset",
  CASE
    WHEN key IS NULL THEN 'null_key'
    WHEN "timestamp" IS NULL OR epoch_us("timestamp") < 0 THEN 'bad_timestamp'
    WHEN value IS NULL OR regexp_full_match(value, '[\s\x0B]*') THEN 'empty_payload'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT'
      OR len(top_keys) <> len(list_distinct(top_keys))
      OR (inner_keys IS NOT NULL AND len(inner_keys) <> len(list_distinct(inner_keys)))
      OR (md_type IS NOT NULL AND md_type NOT IN ('OBJECT', 'NULL'))
      OR (gn_type IS NOT NULL AND gn_type NOT IN ('VARCHAR', 'NULL'))
      OR (bv_type IS NOT NULL AND bv_type NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
      OR (bv_type = 'DOUBLE' AND bv_text IN ('NaN', '-NaN', 'Infinity', '-Infinity'))
      THEN 'malformed_json'
    WHEN len(list_filter(top_keys, lambda k: k <> 'messageData')) > 0
      OR len(list_filter(coalesce(inner_keys, []),
                         lambda k: k NOT IN ('generatorName', 'messageType', 'businessValue'))) > 0
      THEN 'unknown_field'
    WHEN md_type IS NULL OR md_type = 'NULL' THEN 'missing_message'
    WHEN mt_type IS NOT NULL AND mt_type <> 'NULL'
      AND mt NOT IN (SELECT type_name FROM message_types) THEN 'unknown_type'
    WHEN bv_type IS NULL OR bv_type = 'NULL' OR try_cast(bv_text AS FLOAT) IS NULL
      OR isinf(try_cast(bv_text AS FLOAT)) THEN 'bad_value'
  END AS reject_reason,
  gn AS generator_name, mt AS message_type, try_cast(bv_text AS FLOAT) AS business_value
FROM fields
"""


def timed_records_sql(window_us: int, records_sql: str = CLASSIFIED_RECORDS_SQL) -> str:
    """CTEs ``classified``, ``timed`` (accepted records with window bounds in
    microseconds, ``prev_us`` and ``is_late``) and ``closing`` (``closing_us``)
    for one window size, as a WITH prefix."""
    return f"""
WITH classified AS ({records_sql}),
acc AS (
  SELECT *, epoch_us("timestamp") AS us FROM classified WHERE reject_reason IS NULL
),
timed0 AS (
  SELECT *, us - (us % {window_us}) AS ws_us, us - (us % {window_us}) + {window_us} AS we_us,
    max(us) OVER (PARTITION BY "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
  FROM acc
),
timed AS (
  SELECT *, coalesce(prev_us IS NOT NULL AND we_us <= prev_us, false) AS is_late FROM timed0
),
closing AS (
  SELECT min(m) AS closing_us FROM (SELECT max(us) AS m FROM acc GROUP BY "partition")
)
"""


FIVE_SECONDS_US = 5_000_000
ONE_HOUR_US = 3_600_000_000
