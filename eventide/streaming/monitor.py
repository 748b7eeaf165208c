"""Watching a log stream: what became of the records of each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.schemas import REJECT_REASONS
from eventide.session import in_small_splits, new_work_folder
from eventide.sources import results as R
from eventide.sources import tables
from eventide.streaming.jobs import log_stream, run_to_end, start_batches
from eventide.streaming.state import classified_once, rejected_rows, state_settings

REPORT_DDL = "batch_id long, outcome string, record_count long"
ACCEPTED = "accepted"


def start_batch_report(records: DataFrame, registry: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine rejected records and count all outcomes of each micro-batch as it ends.

    The counts are observed on the pass that writes ``work_dir/quarantine/run=<batch>`` and go to
    ``work_dir/report/run=<batch>``.  Copies of a record count once, in the first micro-batch that holds it.
    """
    spark = records.sparkSession
    outcome = F.coalesce("reject_reason", F.lit(ACCEPTED))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch = batch.observe(seen, *(F.count_if(outcome == o).alias(o) for o in (ACCEPTED, *REJECT_REASONS)))
        wrote = R.write_table_once(rejected_rows(batch), f"{work_dir}/quarantine/run={batch_id}", ["partition", "offset"])
        if not wrote:  # a stop came between the quarantine and the report
            batch.write.format("noop").mode("overwrite").save()
        counts = [(batch_id, o, n) for o, n in seen.get.items() if n]
        R.write_table_once(spark.createDataFrame(counts, REPORT_DDL), f"{work_dir}/report/run={batch_id}", ["outcome"])

    with state_settings(spark):
        return start_batches(
            classified_once(records, registry), f"{work_dir}/checkpoint", handle, trigger or {"availableNow": True}
        )


@in_small_splits
def stream_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected records of each micro-batch of the log, by reason."""
    work = new_work_folder(spark, "batch-report")
    run_to_end(start_batch_report(log_stream(spark, tables_dir), tables.registry(spark, tables_dir), work))
    return spark.read.schema(REPORT_DDL).parquet(f"{work}/report").select("batch_id", "outcome", "record_count")
