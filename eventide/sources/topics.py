"""Topics to read from and publish to: Kafka, or folders of messages where there is no broker.

A published message is ``key, value, headers``.  Delivery is at least once: a job that stops while
it publishes repeats the batch, so readers drop equal copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.log import read_kafka

MESSAGE_SCHEMA = "key string, value string, headers array<struct<key: string, value: binary>>"


@dataclass(frozen=True)
class Topics:
    """The topics of the broker at ``servers``, or one sub-folder of ``folder`` for each topic."""

    spark: SparkSession
    servers: str | None = None
    folder: str | None = None

    def read_log_stream(self, topic: str) -> DataFrame:
        """Records of a Kafka topic as a stream, from the earliest offset."""
        return read_kafka(self.spark, self.servers, topic)

    def end_offsets(self, topic: str) -> DataFrame:
        """The last offset of each partition of a Kafka topic, from one pass over its records."""
        records = read_kafka(self.spark, self.servers, topic, streaming=False)
        return records.groupBy("partition").agg(F.max("offset").alias("end_offset"))

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append ``messages(key, value, headers)`` to a topic."""
        messages = messages.select("key", "value", "headers")
        if self.servers:
            to = messages.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
            to.option("topic", topic).save()
        else:
            messages.write.mode("append").parquet(f"{self.folder}/{topic}")

    def read(self, topic: str) -> DataFrame:
        """All messages published to a topic so far, equal copies once."""
        if self.servers:
            found = self.spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
            found = found.option("subscribe", topic).option("includeHeaders", "true").load()
            found = found.select(F.col("key").cast("string"), F.col("value").cast("string"), "headers")
        else:
            found = self.spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.folder}/{topic}")
        return found.distinct()


def headers(**values: Column) -> Column:
    """Message headers with the text of each value; those that are null are left out."""
    pairs = [F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value")) for k, v in values.items()]
    return F.filter(F.array(*pairs), lambda h: h.value.isNotNull())


def header(name: str) -> Column:
    """The text of one header, or null."""
    found = F.filter("headers", lambda h: h.key == name)
    return F.try_element_at(found, F.lit(1)).getField("value").cast("string")
