"""Session-level helpers: working folders and recommended settings."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SPLIT_BYTES = 16 << 20

# Settings the jobs are designed for.  Session time zone UTC keeps window
# bounds and hour buckets aligned to UTC; AQE re-plans joins and shuffle
# sizes from measured statistics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Runtime options that hold inside; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def in_small_splits(query: Callable) -> Callable:
    """Let ``query(spark, ...)`` read its tables in splits of :data:`SPLIT_BYTES` at most.

    Spark makes few more splits than there are cores; where decoding takes long, all cores then wait for the last few.
    A stream reads files by the options its session has while it runs, so they hold until the query returns.
    """

    @functools.wraps(query)
    def run(spark: SparkSession, *args, **kwargs):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
            return query(spark, *args, **kwargs)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach
    (HDFS, S3, ...).  Only in local mode, where driver and executors share
    one machine, is a private temporary folder created when it is unset.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; jobs that keep state or cut "
            "lineage need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
