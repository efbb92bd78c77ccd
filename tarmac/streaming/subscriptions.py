"""A subscription to a feed's topic: its rows in the keyed table, and an account of the offsets read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.keyed import KeyedTable
from tarmac.plans.feeds import FeedSpec


def start_subscription(messages: DataFrame, spec: FeedSpec, table: KeyedTable, account: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Store the rows decoded from ``messages``, and for each micro-batch and partition what was read, below ``account``.

    A repeated micro-batch replaces what it wrote. A row counts as valid when it has its feed's whole key.
    """
    def store(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            load = f"b{number:012d}"
            rows = spec.typer(batch).where(spec.storable())
            table.upsert(rows, load, only_winners=False)
            read = batch.select("partition", "offset", F.lit(1).alias("messages"), F.lit(0).alias("rows_valid"))
            both = read.unionByName(rows.select("partition", "offset", F.lit(0).alias("messages"), F.lit(1).alias("rows_valid")))
            _totals(both.select("*", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))).write.mode("overwrite").parquet(f"{account}/load={load}")
        finally:
            batch.unpersist()

    return messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("partition").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                          F.sum("messages").alias("messages"), F.sum("rows_valid").alias("rows_valid"))


def offsets_read(spark: SparkSession, account: str, feed: str) -> DataFrame:
    """Per partition: the smallest and greatest offset read, messages and valid rows, over all runs."""
    return _totals(spark.read.option("basePath", account).parquet(account)).select(F.lit(feed).alias("feed"), "*")
