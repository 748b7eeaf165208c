"""Write-once outputs on any Hadoop-compatible file system.

Jobs never delete or overwrite a folder they were given.  Instead each
output folder is written once: when it already holds a ``_SUCCESS`` marker
(Spark writes it last), a rerun skips it.  A run can also stop after some or
all files were published but before the marker; then a rerun appends only
the rows that are not there yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system.

    Asks Spark's own file listing (public API, any Hadoop-compatible file
    system); a missing path raises ``PATH_NOT_FOUND`` when the reader lists it.
    """
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_*").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
    return True


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rows_not_in(df: DataFrame, there: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys, nulls matching nulls, are not in ``there``."""
    there = there.select(*(F.col(k).alias(f"_there_{k}") for k in keys)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_there_{k}")) for k in keys]
    return df.join(there, same, "left_anti")


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` to the Parquet folder ``path`` whose keys it does not hold yet."""
    if path_exists(df.sparkSession, path):
        df = rows_not_in(df, df.sparkSession.read.schema(df.schema).parquet(path), keys)
    df.write.mode("append").parquet(path)


def write_once(
    df: DataFrame, path: str, write: Callable[[object], None], keys: list[str] | None = None, fmt: str = "parquet"
) -> bool:
    """Append ``df`` to ``path`` with ``write(df.write.mode("append"))``
    unless an earlier run already committed that folder.  Returns whether
    it wrote.  Rows that a stopped run left there are told by ``keys``, or by
    all columns."""
    if is_committed(df.sparkSession, path):
        return False
    if path_exists(df.sparkSession, path):
        there = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
        df = rows_not_in(df, there, keys) if keys else df.exceptAll(there)
    write(df.write.mode("append"))
    return True


RUN_SCHEMA = "run bigint"


def commit_run(spark: SparkSession, commits_dir: str, run: int) -> None:
    """Record that run ``run`` finished: a marker folder ``run=<n>`` under
    ``commits_dir``, written once and last."""
    path = f"{commits_dir.rstrip('/')}/run={run}"
    write_once(spark.createDataFrame([(run,)], RUN_SCHEMA), path, lambda w: w.parquet(path))


def list_committed_runs(spark: SparkSession, commits_dir: str) -> list[int]:
    """Run numbers with a commit marker, ascending (lists the folder)."""
    if not path_exists(spark, commits_dir):
        return []
    rows = spark.read.schema(RUN_SCHEMA).parquet(commits_dir).distinct().collect()
    return sorted(r.run for r in rows)
