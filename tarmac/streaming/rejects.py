"""Live messages and aircraft states that can't be stored, kept with their text and the reason, to be repaired and replayed.

Each micro-batch goes two ways: good rows into the feed's keyed table, the rest into a quarantine. Both are written under
the micro-batch's id, so a repeated one replaces its rows in both and they stay in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import cleaning as C
from tarmac.operators.keyed import KeyedTable
from tarmac.plans import feeds
from tarmac.plans.feeds import FeedSpec
from tarmac.session import new_location
from tarmac.sources.messages import stored_messages
from tarmac.streaming.feeds import keyed_stream_table
from tarmac.streaming.upserts import drain

KEY = ["feed", "partition", "offset", "position"]


def rejected_aircraft(messages: DataFrame) -> DataFrame:
    """``position``, ``reason`` and the message of each state without aircraft or time, and of each message without states."""
    states = feeds.json_object("value", S.AIRCRAFT_JSON).getField("states")
    each = messages.select("partition", "offset", "msg_time", "value", F.posexplode_outer(states).alias("position", "state"))
    reason = (F.when(F.col("position").isNull(), F.when(feeds.is_json("value"), "no_states").otherwise("bad_json"))
               .when(C.json_value(feeds.state_slot(F.col("state"), 0), "string").isNull(), "no_icao24")
               .when(C.json_value(feeds.state_slot(F.col("state"), 3), "bigint").isNull(), "no_time_position"))
    return each.select(F.lit("aircraft").alias("feed"), "partition", "offset", "position", reason.alias("reason"), "msg_time", "value").where(F.col("reason").isNotNull())


def rejected_weather(messages: DataFrame) -> DataFrame:
    """The first reason, if any, why a weather message can't be stored, with the message."""
    decoded = feeds.decode_weather(messages, extra=("value",))
    reason = F.when(~feeds.is_json("value"), "bad_json")
    for name in S.WEATHER_KEY:
        reason = reason.when(F.col(name).isNull(), f"no_{name}")
    return decoded.select(F.lit("weather").alias("feed"), "partition", "offset", F.lit(None).cast("int").alias("position"),
                          reason.alias("reason"), "msg_time", "value").where(F.col("reason").isNotNull())


REJECTS = {"aircraft": rejected_aircraft, "weather": rejected_weather}


def run_with_quarantine(messages: DataFrame, spec: FeedSpec, table: KeyedTable, quarantine: str, checkpoint: str, trigger: dict) -> None:
    """Stream ``messages`` into ``table`` and what can't be stored there into the Parquet folder ``quarantine``."""
    def store(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            load = f"b{number:012d}"
            table.upsert(spec.typer(batch).where(spec.storable()), load, only_winners=False)
            REJECTS[spec.name](batch).write.mode("overwrite").parquet(f"{quarantine}/feed_load={spec.name}-{load}")
        finally:
            batch.unpersist()

    query = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        drain(query)


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft state and message of both live feeds that can't be stored, with the reason."""
    path = new_location(spark, "rejects")
    for spec in (feeds.AIRCRAFT, feeds.WEATHER):
        messages = stored_messages(spark, root, f"{spec.name}_messages")
        run_with_quarantine(messages, spec, keyed_stream_table(spark, spec, f"{path}/{spec.name}"), f"{path}/quarantine",
                            f"{path}/checkpoint-{spec.name}", {"availableNow": True})
    return spark.read.parquet(f"{path}/quarantine").select(*KEY, "reason")
