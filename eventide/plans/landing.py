"""Land the log as a typed message table plus a quarantine table.

Each run takes only records whose (partition, offset) no other run landed,
so rerunning on the same or a grown log, or streaming it in any order, lands
every record once.  Layout under the target folder:

``typed/run=<n>``       accepted records as flat typed rows
``quarantine/run=<n>``  rejected records with their reason
``rejudged``            records whose outcome changed after new types were registered
``_state/commits/run=<n>``  the commit record of run n, written last

Every folder is written once, so a stopped run is repeated safely under
the same number.  A row in ``rejudged`` takes the place of the record's row in
the quarantine: one appended row moves a record from one table to the other,
so a stop at any point leaves no record in both or in neither.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.quality import ACCEPTED_MESSAGES_SQL
from eventide.plans.replay import LAND_PARQUET, LANDED_SCHEMA as OUTCOME_SCHEMA, Replay
from eventide.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, RECORD_COLUMNS, REJECTED_COLUMNS, REJECTED_SCHEMA
from eventide.session import new_work_folder
from eventide.sources import tables
from eventide.sources.files import commit_run, list_committed_runs, path_exists, rows_not_in, write_once

LANDED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("run", T.IntegerType())]
)


class TypedMessageLanding:
    """Insert-only landing of accepted and rejected records."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        self.target = target_dir.rstrip("/")
        self.state = f"{self.target}/_state"

    def committed_runs(self) -> list[int]:
        return list_committed_runs(self.spark, f"{self.state}/commits")

    def _landed_by_others(self, run: int, records: DataFrame) -> DataFrame:
        """``(partition, offset)`` of the records that other runs landed within the offsets of ``records``.
        Files outside that range are skipped, so a run reads about as many keys as it brings."""
        low, high = records.agg(F.min("offset"), F.max("offset")).first()
        landed = self.spark.createDataFrame([], LANDED_SCHEMA)
        for name in ("typed", "quarantine"):
            if path_exists(self.spark, f"{self.target}/{name}"):
                landed = landed.union(self.spark.read.schema(LANDED_SCHEMA).parquet(f"{self.target}/{name}"))
        return landed.where((F.col("run") != run) & F.col("offset").between(low, high)).select("partition", "offset")

    def run(self, records: DataFrame, registry: DataFrame, run: int | None = None) -> int:
        if run is None:
            runs = self.committed_runs()
            run = runs[-1] + 1 if runs else 0
        fresh = rows_not_in(records, self._landed_by_others(run, records), ["partition", "offset"])
        rp = Replay(fresh, registry, land=LAND_PARQUET, work_dir=f"{self.state}/classified/run={run}")
        rp.materialize()
        keys = ["partition", "offset"]
        typed_dir = f"{self.target}/typed/run={run}"
        quarantine_dir = f"{self.target}/quarantine/run={run}"
        write_once(rp.accepted, typed_dir, lambda w: w.parquet(typed_dir), keys)
        write_once(rp.rejected, quarantine_dir, lambda w: w.parquet(quarantine_dir), keys)
        commit_run(self.spark, f"{self.state}/commits", run)
        return run

    def typed(self) -> DataFrame:
        readmitted = self._rejudged().where("reject_reason IS NULL").select(*MESSAGE_COLUMNS)
        return self._read("typed", MESSAGE_SCHEMA).select(*MESSAGE_COLUMNS).union(readmitted)

    def quarantine(self) -> DataFrame:
        rejudged = self._rejudged()
        waiting = self._read("quarantine", REJECTED_SCHEMA).join(rejudged, ["partition", "offset"], "left_anti")
        still = rejudged.where("reject_reason IS NOT NULL").select(*REJECTED_COLUMNS)
        return waiting.select(*REJECTED_COLUMNS).union(still)

    def readmit(self, registry: DataFrame) -> DataFrame:
        """Judge the records of unknown types again by ``registry``, which names the new types too, and
        return those that moved to the typed table.  Other reasons do not depend on the registry.  A
        repeated run moves only what an earlier one left."""
        unknown = F.lit("unknown_type")
        waiting = self.quarantine().where(F.col("reject_reason") == unknown).select(*RECORD_COLUMNS)
        outcomes = Replay(waiting, registry, work_dir=new_work_folder(self.spark, "judged-again")).landed
        changed = outcomes.where(~F.col("reject_reason").eqNullSafe(unknown)).select(*OUTCOME_SCHEMA.names)
        changed.write.mode("append").parquet(f"{self.target}/rejudged")
        return changed.where("reject_reason IS NULL").select(*MESSAGE_COLUMNS)

    def _rejudged(self) -> DataFrame:
        return self._read("rejudged", OUTCOME_SCHEMA)

    def _read(self, name: str, schema) -> DataFrame:
        path = f"{self.target}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def typed_message_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole log once into a fresh target and return the typed
    table (rerunning :meth:`TypedMessageLanding.run` on a grown log adds
    only records not landed before)."""
    landing = TypedMessageLanding(spark, new_work_folder(spark, "typed-landing"))
    landing.run(tables.log_records(spark, tables_dir), tables.registry(spark, tables_dir))
    return landing.typed().select(*[f.name for f in MESSAGE_SCHEMA.fields])


NEW_TYPES = ("TYPE41", "TYPE42", "TYPE43", "TYPE44")

# Expected-result SQL (DuckDB, tables registered as views under their names).
_TYPE_NAMES = "SELECT type_name FROM message_types"
READMITTED_MESSAGES_SQL = f"""
SELECT * FROM ({ACCEPTED_MESSAGES_SQL.replace(_TYPE_NAMES, f"{_TYPE_NAMES} UNION ALL SELECT unnest({list(NEW_TYPES)})")})
WHERE ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM ({ACCEPTED_MESSAGES_SQL}))
"""


def with_new_types(registry: DataFrame, names: Iterable[str]) -> DataFrame:
    """The registered type names and ``names``."""
    new = registry.sparkSession.createDataFrame([(n,) for n in names], "type_name string")
    return registry.select("type_name").union(new)


def readmit_new_types_job(
    spark: SparkSession, tables_dir: str, new_types: Iterable[str] = NEW_TYPES, target_dir: str | None = None
) -> DataFrame:
    """Land the log with the registered types, then take back the quarantined records that ``new_types`` make
    valid.  Returns the readmitted messages.  ``target_dir`` names tables landed earlier, which are then
    brought up to date first; by default they are new."""
    landing = TypedMessageLanding(spark, target_dir or new_work_folder(spark, "typed-landing"))
    registry = tables.registry(spark, tables_dir)
    landing.run(tables.log_records(spark, tables_dir), registry)
    return landing.readmit(with_new_types(registry, new_types))
