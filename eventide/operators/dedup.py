"""Finding repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import running_aggregate

COPY_KEYS = ["partition", "digest"]


def copies_of_earlier_records(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier record's partition, key, value and
    timestamp (nulls matching nulls) at a higher offset.

    ``records`` holds one row per (partition, offset).  Output:
    ``partition, offset, first_offset, copy_number`` for every copy but the
    first.  Groups of copies are found with an aggregate (partial
    aggregation absorbs a huge group); only rows of groups with copies are
    ranked, and ranking uses the chunked running count, so even one group
    holding a third of the log is spread over many tasks.
    """
    # JSON leaves null fields out, so a null differs from every text.
    content = F.to_json(F.struct("key", "value", F.unix_micros("timestamp").alias("at")))
    # 128 bits tell records apart at any size of log, and every record is sent with them twice.
    digest = F.unhex(F.substring(F.sha2(content, 256), 1, 32))
    records = records.select("partition", "offset", digest.alias("digest"))
    renamed = {k: f"_copy_{k}" for k in COPY_KEYS}
    groups = (
        records.groupBy(*COPY_KEYS)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("offset").alias("first_offset"))
        .where(F.col("_copies") > 1)
        .select(*[F.col(k).alias(r) for k, r in renamed.items()], "first_offset")
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    members = records.join(groups, cond, "inner").select(*COPY_KEYS, "offset", "first_offset")
    # The running count reads its input twice.  Both readings take the few members from this shuffle, so the log is
    # searched once; for that they need the same columns, hence the first offset among the group's keys.
    members = members.repartition("partition", "offset").withColumn("_one", F.lit(1))
    ranked = running_aggregate(
        members,
        [*COPY_KEYS, "first_offset"],
        "offset",
        "_one",
        "sum",
        "copy_number",
        include_current=True,
    )
    return ranked.where(F.col("copy_number") > 1).select(
        "partition", "offset", "first_offset", F.col("copy_number").cast("int").alias("copy_number")
    )
