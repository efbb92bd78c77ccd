"""Topics of a message broker as streams, through any client that can name offsets and read ranges of them.

Use it where Spark's own connector for a broker is not at hand. A subclass of ``Topic`` says how to reach the broker.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tarmac.session import path_exists

# Offsets that one task reads at most.
TASK_OFFSETS = 100_000


@dataclass
class OffsetRange(InputPartition):
    """Offsets of one partition of the topic, from ``start`` to before ``end``; some of them may not exist."""

    partition: int
    start: int
    end: int


class Topic(DataSource):
    """A topic as a stream source. Offsets are kept in the stream's checkpoint."""

    def schema(self) -> str:
        return "topic string, partition int, offset bigint, msg_time timestamp, value binary"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _Reader(self)

    @abstractmethod
    def next_offsets(self) -> dict[int, int]:
        """For each partition, the offset that its next message will have at least."""

    @abstractmethod
    def messages(self, found: OffsetRange) -> Iterator[tuple[str, int, int, datetime, bytes]]:
        """The messages of a range. It runs in a task and may be repeated."""


class _Reader(DataSourceStreamReader):
    def __init__(self, topic: Topic) -> None:
        self.topic = topic

    def initialOffset(self) -> dict:
        return json.loads(self.topic.options["start"])

    def latestOffset(self) -> dict:
        return {str(p): offset for p, offset in self.topic.next_offsets().items()}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        # A partition that is new since the start is read from its beginning.
        return [OffsetRange(int(p), at, min(at + TASK_OFFSETS, last)) for p, last in end.items() for at in range(start.get(p, 0), last, TASK_OFFSETS)]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        return self.topic.messages(partition)


def subscribe(spark: SparkSession, topic: type[Topic], options: dict[str, str], progress: str) -> DataFrame:
    """The messages of a topic from the newest offset on, as a message stream with text values.

    The offsets at which the subscription began are kept in the folder ``progress``. So a job that stops before its first
    message, and starts again, misses none that came in between.
    """
    spark.dataSource.register(topic)
    if not path_exists(spark, f"{progress}/_SUCCESS"):
        begin = json.dumps({str(p): offset for p, offset in topic(options).next_offsets().items()})
        spark.createDataFrame([(begin,)], "value string").coalesce(1).write.text(progress)
    start = spark.read.text(progress).first()["value"]
    return (spark.readStream.format(topic.name()).options(**options, start=start).load()
            .withColumn("value", F.col("value").cast("string")))
