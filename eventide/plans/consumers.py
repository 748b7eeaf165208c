"""Consumer-group reports over the log and its committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import offsets as O
from eventide.plans.quality import distinct_records
from eventide.sources import tables

DEFAULT_GROUP = "totals-consumer"

# Expected-result SQL (DuckDB, tables registered as views under their names).
CONSUMER_LAG_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset" FROM topic_records),
parts AS (SELECT "partition", count(*) AS n, max("offset") + 1 AS end_offset FROM recs GROUP BY 1),
commits AS (SELECT DISTINCT * FROM committed_offsets),
latest AS (
  SELECT group_id, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM commits GROUP BY 1, 2
),
pairs AS (SELECT g.group_id, p."partition", p.n, p.end_offset
          FROM (SELECT DISTINCT group_id FROM commits) g, parts p)
SELECT pairs.group_id, pairs."partition", l.committed_offset, pairs.end_offset,
       CASE WHEN l.committed_offset IS NULL THEN pairs.n
            ELSE (SELECT count(*) FROM recs r
                  WHERE r."partition" = pairs."partition" AND r."offset" >= l.committed_offset)
       END AS lag
FROM pairs LEFT JOIN latest l ON l.group_id = pairs.group_id AND l."partition" = pairs."partition"
"""

OFFSET_RESETS_SQL = """
WITH commits AS (SELECT DISTINCT * FROM committed_offsets),
ordered AS (
  SELECT group_id, "partition", committed_at, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                     ORDER BY committed_at, committed_offset) AS previous_offset
  FROM commits
)
SELECT group_id, "partition", committed_at, previous_offset, committed_offset
FROM ordered WHERE committed_offset < previous_offset
"""

RESUME_FROM_COMMITS_SQL = """
WITH recs AS (SELECT DISTINCT ON ("partition", "offset") * FROM topic_records),
latest AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM (SELECT DISTINCT * FROM committed_offsets WHERE group_id = 'totals-consumer')
  GROUP BY 1
)
SELECT r.key, r.value, r."timestamp", r."partition", r."offset"
FROM recs r LEFT JOIN latest l ON l."partition" = r."partition"
WHERE l.committed_offset IS NULL OR r."offset" >= l.committed_offset
"""

PARTITION_COMMIT_LAG_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_records),
pairs AS (
  SELECT * FROM (SELECT DISTINCT group_id FROM committed_offsets), (SELECT DISTINCT "partition" FROM recs)
),
covered AS (
  SELECT c.group_id, r."partition", r."offset",
         (epoch_us(min(c.committed_at)) - epoch_us(any_value(r."timestamp"))) // 1000 AS latency
  FROM recs r JOIN committed_offsets c ON c."partition" = r."partition" AND c.committed_offset > r."offset"
  WHERE epoch_us(r."timestamp") >= 0
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, "partition" ORDER BY latency) AS place,
         count(*) OVER (PARTITION BY group_id, "partition") AS n
  FROM covered
),
measured AS (
  SELECT group_id, "partition", count(*) AS n, avg(latency) AS mean, max(latency) AS most,
         min(latency) FILTER (WHERE place * 100 >= n * 95) AS p95
  FROM ranked GROUP BY ALL
)
SELECT group_id, "partition", coalesce(n, 0) AS committed_records,
       (SELECT count(*) FROM recs r WHERE r."partition" = pairs."partition" AND epoch_us(r."timestamp") >= 0)
         - coalesce(n, 0) AS uncommitted_records,
       mean AS avg_latency_ms, p95 AS p95_latency_ms, most AS max_latency_ms
FROM pairs LEFT JOIN measured USING (group_id, "partition")
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: records still unread after the latest commit."""
    offsets = tables.log_records(spark, tables_dir).select("partition", "offset").dropDuplicates()
    return O.consumer_lag(offsets, tables.commits(spark, tables_dir))


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group back to an earlier offset."""
    return O.offset_resets(tables.commits(spark, tables_dir))


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """The records a consumer group still has to read after a stop."""
    commits = tables.commits(spark, tables_dir).where(F.col("group_id") == F.lit(group_id))
    latest = O.latest_commits(O.distinct_commits(commits))
    return distinct_records(O.unread_records(tables.log_records(spark, tables_dir), latest))


def partition_commit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: how long records waited from their event time until the group committed past them."""
    records = tables.log_records(spark, tables_dir).select("partition", "offset", "timestamp")
    return O.commit_latency(records, tables.commits(spark, tables_dir))
