"""Departure delays per airport and hour, from scheduled times and departures as they are observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable
from tarmac.plans import feeds
from tarmac.session import new_location
from tarmac.sources.tables import stream_table
from tarmac.streaming.revisions import RevisedSums
from tarmac.streaming.upserts import drain

# Departures earlier or later than this, in minutes, are errors of the feed.
MOST_EARLY, MOST_LATE = 120, 1440
# Minutes from which a delay is significant.
SIGNIFICANT = 15


def hourly_shares(flights: DataFrame) -> DataFrame:
    """What each flight adds to its origin's hours: it waits in every hour until the one in which it leaves.

    A waiting flight's delay is how long it is overdue when the hour ends; that of a departed one is final.
    """
    late = F.unix_timestamp("salida_real") - F.unix_timestamp("salida_programada")
    counted = flights.where(F.col("codigo_aeropuerto_origen").isNotNull() & late.between(-60 * MOST_EARLY, 60 * MOST_LATE))
    left, one = F.date_trunc("hour", "salida_real"), F.expr("interval 1 hour")
    first = F.date_trunc("hour", F.least("salida_programada", "salida_real"))
    hours = counted.select(F.col("codigo_aeropuerto_origen").alias("airport"), "salida_programada", late.alias("late"), left.alias("left"),
                           F.explode(F.sequence(first, left, one)).alias("hour"))
    gone = F.col("hour") == F.col("left")
    overdue = F.unix_timestamp(F.col("hour") + one) - F.unix_timestamp("salida_programada")
    delay = F.when(gone, F.col("late")).otherwise(overdue)
    return hours.select("airport", "hour", F.lit(1).cast("long").alias("flights"), gone.cast("long").alias("departed"),
                        delay.alias("delay_s"), (delay > 60 * SIGNIFICANT).cast("long").alias("significant"))


def departure_sums(spark: SparkSession, path: str) -> RevisedSums:
    """The hourly sums kept below ``path``."""
    spec = feeds.SAMPLES
    columns = ["id_vuelo", "codigo_aeropuerto_origen", "salida_programada", "salida_real"]
    return RevisedSums(KeyedTable(spark, f"{path}/flights", list(spec.key), list(spec.order), columns), f"{path}/hours",
                       ["airport", "hour"], ["flights", "departed", "delay_s", "significant"], hourly_shares)


def estimated_delays(sums: DataFrame) -> DataFrame:
    return sums.select("airport", "hour", "departed", (F.col("flights") - F.col("departed")).alias("waiting"),
                       (F.col("delay_s") / 60 / F.col("flights")).alias("mean_estimated_delay_min"), "significant")


def run_departures(lines: DataFrame, sums: RevisedSums, checkpoint: str, trigger: dict) -> None:
    """Feed a stream of sampled flight lines into ``sums``. A later line of a flight takes back what an earlier one added."""
    spec = feeds.SAMPLES
    query = (spec.typer(lines).where(spec.storable()).writeStream
             .foreachBatch(lambda batch, number: sums.apply(batch, f"b{number:012d}"))
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow"):
        drain(query)


def live_departure_delays(spark: SparkSession, root: str) -> DataFrame:
    """Estimated departure delays per airport and hour, over departed and overdue flights, as a keyed table."""
    path = new_location(spark, "departure_delays")
    sums = departure_sums(spark, path)
    run_departures(stream_table(spark, root, "flight_samples"), sums, f"{path}/checkpoint", {"availableNow": True})
    figures = KeyedTable(spark, f"{path}/figures", ["airport", "hour"], ["version"])
    figures.upsert(estimated_delays(sums.read()).withColumn("version", F.lit(0)), only_winners=False)
    return figures.read()
