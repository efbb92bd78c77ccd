"""Live jobs over the aircraft and weather streams.

None of them keeps streaming state. What a micro-batch brings is stored under
its id, and only the results that it touches are computed again, so late and
corrected messages count in full and a repeated micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import cleaning as C
from tarmac.operators.keyed import KeyedTable, latest_by_key
from tarmac.plans import feeds, live
from tarmac.plans.weather import daily_airport_weather
from tarmac.session import new_location
from tarmac.sources.messages import stored_messages
from tarmac.sources.tables import read_table
from tarmac.streaming.feeds import BACKLOG_TRIGGER
from tarmac.streaming.unified import live_days, live_weather_sums
from tarmac.streaming.upserts import drain


def aircraft_message_metrics(messages: DataFrame) -> DataFrame:
    """Per aircraft message: valid and rejected states, and the valid states' velocity sum and count."""
    states = feeds.json_object("value", S.AIRCRAFT_JSON).getField("states")
    ok = F.filter(states, lambda s: C.json_value(feeds.state_slot(s, 0), "string").isNotNull() & C.json_value(feeds.state_slot(s, 3), "bigint").isNotNull())
    speeds = F.filter(F.transform(ok, lambda s: C.json_value(feeds.state_slot(s, 9), "double")), lambda v: v.isNotNull())
    has_states = F.coalesce(F.size(states) > 0, F.lit(False))
    n_ok = F.when(has_states, F.size(ok)).otherwise(F.lit(0))
    return messages.select(
        "topic", "msg_time", n_ok.alias("rows_valid"),
        F.when(has_states, F.size(states) - F.size(ok)).otherwise(F.lit(1)).alias("rows_rejected"),
        F.when(has_states, F.aggregate(speeds, F.lit(0.0), lambda acc, v: acc + v)).alias("value_sum"),
        F.when(has_states, F.size(speeds)).otherwise(F.lit(0)).alias("value_n"))


def weather_message_metrics(messages: DataFrame) -> DataFrame:
    """Per weather message: 1 valid or 1 rejected, and the temperature of a valid one."""
    j = feeds.json_object("value", S.WEATHER_JSON)
    valid = (j.getField("coord").getField("lat").isNotNull() & j.getField("coord").getField("lon").isNotNull()
             & j.getField("dt").isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    temp = F.when(valid, j.getField("main").getField("temp").cast("double"))
    return messages.select("topic", "msg_time", valid.cast("int").alias("rows_valid"),
                           (~valid).cast("int").alias("rows_rejected"), temp.alias("value_sum"),
                           temp.isNotNull().cast("int").alias("value_n"))


def minute_metrics(per_message: DataFrame) -> DataFrame:
    """Counts per topic and minute of broker time (works on batch and streaming input)."""
    return per_message.groupBy("topic", F.window("msg_time", "1 minute").getField("start").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("rows_valid").cast("bigint").alias("rows_valid"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"), F.sum("value_sum").alias("value_sum"),
        F.sum("value_n").cast("bigint").alias("value_n"))


METRIC_COLUMNS = ["topic", "minute", "messages", "rows_valid", "rows_rejected", "mean_value"]


def finish_metrics(m: DataFrame) -> DataFrame:
    return m.select("topic", "minute", "messages", "rows_valid", "rows_rejected",
                    F.try_divide(F.col("value_sum"), F.when(F.col("value_n") > 0, F.col("value_n").cast("double")))
                    .alias("mean_value"))


def stored_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics kept below ``path``: the sums of what each micro-batch stored."""
    parts = spark.read.option("basePath", path).parquet(path)
    sums = parts.groupBy("topic", "minute").agg(*[F.sum(c).alias(c) for c in ("messages", "rows_valid", "rows_rejected", "value_sum", "value_n")])
    return finish_metrics(sums)


def run_metrics(per_message: DataFrame, path: str, checkpoint: str, trigger: dict) -> None:
    """Stream per-message counts into partial sums per minute, one folder below ``path`` for each micro-batch.

    A repeated micro-batch replaces its own folder, and late messages add to their minute, so the stream keeps no state.
    """
    def store(batch: DataFrame, number: int) -> None:
        minute_metrics(batch).write.mode("overwrite").parquet(f"{path}/load=b{number:012d}")

    query = per_message.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        drain(query)


def stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and topic: messages, decoded rows, rejected rows and mean value, over both feeds."""
    a = stored_messages(spark, root, "aircraft_messages")
    w = stored_messages(spark, root, "weather_messages")
    path = new_location(spark, "stream_metrics")
    run_metrics(aircraft_message_metrics(a).unionByName(weather_message_metrics(w)), path, f"{path}_checkpoint", BACKLOG_TRIGGER)
    return stored_metrics(spark, path)


WINDOW_KEY = ["lat", "lon", "window_start"]


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table of hourly weather windows."""
    return KeyedTable(spark, path, WINDOW_KEY, ["batch"], [*WINDOW_KEY, "observations", "mean_temp", "max_wind_speed"])


def run_weather_windows(spark: SparkSession, messages: DataFrame, table: KeyedTable, checkpoint: str,
                        trigger: dict | None = None) -> KeyedTable:
    """Stream weather messages into hourly windows per location, upserted into ``table``.

    The observations are kept in a keyed table beside it. Each micro-batch computes anew the windows that its messages
    fall into, however late they are, so neither a watermark nor streaming state is needed.
    """
    spec = feeds.WEATHER
    rows = KeyedTable(spark, f"{table.path}_rows", list(spec.key), list(spec.order), ["lat", "lon", "dt", "temp", "wind_speed"])

    def in_windows(df: DataFrame) -> DataFrame:
        return df.withColumn("window_start", F.window("dt", "1 hour").getField("start"))

    def store(batch: DataFrame, number: int) -> None:
        load = f"b{number:012d}"
        rows.upsert(batch, load, only_winners=False)
        came = spark.read.parquet(f"{rows.path}/load={load}")
        touched = in_windows(rows.stored()).join(in_windows(came).select(*WINDOW_KEY).distinct(), WINDOW_KEY, "left_semi")
        now = latest_by_key(touched.select(*rows.columns, *rows.order), rows.keys, rows.order)
        table.upsert(live.weather_window_means_frame(now).withColumn("batch", F.lit(number).cast("long")), load, only_winners=False)

    trigger = trigger or BACKLOG_TRIGGER
    query = (spec.typer(messages).where(spec.storable()).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow"):
        drain(query)
    return table


def weather_window_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean temperature, maximum wind and observation count per polled location, as a stream."""
    messages = stored_messages(spark, root, "weather_messages")
    table = window_table(spark, new_location(spark, "weather_windows_table"))
    return run_weather_windows(spark, messages, table, new_location(spark, "weather_windows_checkpoint")).read()


class TakeOffs:
    """Take-offs found in live aircraft positions, as a keyed table below ``path``.

    A position can only matter to rows of the same aircraft in the 30 minutes after it. Those are looked at again when
    it comes, however late, so that a take-off is withdrawn when a late or corrected position disproves it.
    """

    def __init__(self, spark: SparkSession, path: str, airports: DataFrame) -> None:
        self.airports = airports
        self.positions = KeyedTable(spark, f"{path}/positions", S.AIRCRAFT_KEY, S.AIRCRAFT_ORDER, [*S.AIRCRAFT_KEY, "on_ground", "latitude", "longitude"])
        self.found = KeyedTable(spark, f"{path}/takeoffs", ["icao24", "airborne_time"], ["batch"], ["icao24", "ground_time", "airborne_time", "airport_code"])

    def apply(self, batch: DataFrame, number: int) -> None:
        load, hour = f"b{number:012d}", F.expr("interval 1 hour")
        self.positions.upsert(batch, load, only_winners=False)
        came = batch.sparkSession.read.parquet(f"{self.positions.path}/load={load}").select("icao24", F.col("time_position").alias("_came"))
        own = F.date_trunc("hour", "_came")

        def by_hour(df: DataFrame) -> DataFrame:
            return df.withColumn("_hour", F.date_trunc("hour", "time_position"))

        hours = came.select("icao24", F.explode(F.array(own - hour, own, own + hour)).alias("_hour")).distinct()
        near = by_hour(self.positions.stored()).join(hours, ["icao24", "_hour"], "left_semi")
        near = latest_by_key(near.select(*self.positions.columns, *self.positions.order), self.positions.keys, self.positions.order).persist()
        reached = by_hour(near).join(came.select("*", F.explode(F.array(own, own + hour)).alias("_hour")), ["icao24", "_hour"]).where(
            F.col("time_position").between(F.col("_came"), F.col("_came") + F.make_dt_interval(secs=F.lit(live.TRACK_GAP_S))))
        again = reached.select("icao24", F.col("time_position").alias("airborne_time")).distinct()
        # Rows that are no take-off are stored without a ground time, in place of one found earlier.
        now = again.join(live.ground_movements_frame(near, self.airports), ["icao24", "airborne_time"], "left")
        self.found.upsert(now.withColumn("batch", F.lit(number).cast("long")), load, only_winners=False)
        near.unpersist()

    def read(self) -> DataFrame:
        return self.found.read().where(F.col("ground_time").isNotNull())


def run_takeoffs(messages: DataFrame, takeoffs: TakeOffs, checkpoint: str, trigger: dict) -> None:
    """Stream aircraft messages into ``takeoffs``."""
    spec = feeds.AIRCRAFT
    query = (spec.typer(messages).where(spec.storable()).writeStream.foreachBatch(takeoffs.apply)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow"):
        drain(query)


def ground_movements(spark: SparkSession, root: str) -> DataFrame:
    """Take-offs in the live aircraft feed, as a stream, with the nearest airport of the last position on the ground."""
    path = new_location(spark, "takeoffs")
    found = TakeOffs(spark, path, read_table(spark, root, "airports"))
    run_takeoffs(stored_messages(spark, root, "aircraft_messages"), found, f"{path}/checkpoint", BACKLOG_TRIGGER)
    return found.read()


def lambda_serving_view(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per airport: the batch history, plus days seen only in the live feed.

    The batch part is computed in full; the live part is a set of sums that the weather stream keeps up to date.
    """
    path = new_location(spark, "serving_view")
    sums = live_weather_sums(spark, path, read_table(spark, root, "airports"))
    spec = feeds.WEATHER
    messages = stored_messages(spark, root, "weather_messages")
    query = (spec.typer(messages).where(spec.storable()).writeStream
             .foreachBatch(lambda batch, number: sums.apply(batch, f"b{number:012d}"))
             .option("checkpointLocation", f"{path}/checkpoint").trigger(**BACKLOG_TRIGGER).start())
    drain(query)
    return live.serving_view(daily_airport_weather(spark, root), live_days(sums))
