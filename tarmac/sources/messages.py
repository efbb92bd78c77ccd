"""Message feeds: the aircraft and weather topics.

A message row has ``topic``, ``partition``, ``offset``, ``msg_time`` (broker
time) and ``value`` (the JSON text). The same columns come from a Kafka
subscription, from a folder of stored messages read as a stream, or from a
stored table read as a batch, so the decoding code is shared by all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import MESSAGE_SCHEMA
from tarmac.sources.tables import stream_table


def stored_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The messages of table ``name`` below ``root``, a file or a folder of files, as a stream with a declared schema."""
    return stream_table(spark, root, name, MESSAGE_SCHEMA)


def message_stream_from_files(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored messages in ``folder`` read as a stream with a declared schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def message_stream_from_kafka(spark: SparkSession, servers: str, topic: str,
                              starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """A Kafka topic as a message stream (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"))
