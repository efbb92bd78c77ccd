"""Live aircraft joined with live weather while both streams run, and the airports' weather risk.

Each micro-batch may bring aircraft rows, weather rows or both, late ones and corrections included. It stores them and
then joins again only what they touch: the aircraft rows that came, and the stored ones that new weather applies to. The
risk of a 15-minute window is computed again when a joined row enters it, changes or leaves it. Rows are never left out
for being late, and no streaming state is kept: repeating a micro-batch writes its own rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.operators.keyed import KeyedTable, latest_by_key
from tarmac.plans import feeds, live
from tarmac.session import new_location
from tarmac.sources.messages import stored_messages
from tarmac.sources.tables import read_table
from tarmac.streaming.unified import unified_log
from tarmac.streaming.upserts import drain

WINDOW = "15 minutes"


class FlightWeather:
    """The stored feeds, their join and the airports' risk, as keyed tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str, airports: DataFrame) -> None:
        self.airports = airports
        self.positions = KeyedTable(spark, f"{path}/positions", S.AIRCRAFT_KEY, S.AIRCRAFT_ORDER,
                                    [*S.AIRCRAFT_KEY, "on_ground", "baro_altitude", "airport_code", "distance_km"])
        self.weather = KeyedTable(spark, f"{path}/weather", S.WEATHER_KEY, S.MESSAGE_ORDER, [*S.WEATHER_KEY, *live.JOIN_WEATHER, "airport_code"])
        self.joined = KeyedTable(spark, f"{path}/joined", S.AIRCRAFT_KEY, ["batch"], live.JOINED_COLUMNS)
        self.risk = KeyedTable(spark, f"{path}/risk", ["airport_code", "window_start"], ["batch"],
                               ["airport_code", "window_start", "aircraft", "aircraft_at_risk", "risk_level"])

    def apply(self, positions: DataFrame, observations: DataFrame, number: int) -> None:
        """Store a micro-batch's decoded rows of both feeds and bring the joined rows and risks up to date."""
        load = f"b{number:012d}"
        hour = F.expr("interval 1 hour")
        came = live.located_positions(positions, self.airports).persist()
        seen = live.located_weather(observations, self.airports).persist()
        self.positions.upsert(came.select(*self.positions.columns, *self.positions.order), load, only_winners=False)
        self.weather.upsert(seen.select(*self.weather.columns, *self.weather.order), load, only_winners=False)

        stored = self.positions.stored()
        applies = seen.where("airport_code is not null").select(
            "airport_code", F.explode(F.array(F.date_trunc("hour", "dt"), F.date_trunc("hour", "dt") + hour)).alias("_hour"), "dt")
        reached = stored.withColumn("_hour", F.date_trunc("hour", "time_position")).join(applies, ["airport_code", "_hour"]).where(
            F.col("time_position").between(F.col("dt"), F.col("dt") + hour))
        touched = came.select(*S.AIRCRAFT_KEY).unionByName(reached.select(*S.AIRCRAFT_KEY)).distinct()
        now = self.positions.rows_of(touched).persist()
        hours = now.select("airport_code", F.explode(F.array(F.date_trunc("hour", "time_position"), F.date_trunc("hour", "time_position") - hour)).alias("_hour"))
        known = self.weather.stored().withColumn("_hour", F.date_trunc("hour", "dt")).join(hours, ["airport_code", "_hour"], "left_semi")
        known = latest_by_key(known.select(*self.weather.columns, *self.weather.order), self.weather.keys, self.weather.order)
        joined = live.with_latest_weather(now, known).select(*live.JOINED_COLUMNS, F.lit(number).cast("long").alias("batch"))

        before = self.joined.stored(load)
        # Rows without weather are stored too: they replace a match that a correction ended.
        self.joined.upsert(joined, load, only_winners=False)
        changed = self.joined.spark.read.parquet(f"{self.joined.path}/load={load}").select("icao24", "time_position", "airport_code")
        if before is not None:
            changed = changed.unionByName(before.join(touched, S.AIRCRAFT_KEY, "left_semi").select("icao24", "time_position", "airport_code"))
        windows = self._windows(changed).where("airport_code is not null").select("airport_code", "window_start").distinct()
        near = self._windows(self.joined.stored()).join(windows, ["airport_code", "window_start"], "left_semi").select(*S.AIRCRAFT_KEY)
        rows = self.joined.rows_of(near).where(F.col("weather_dt").isNotNull())
        risks = windows.join(live.airport_risk_frame(rows), ["airport_code", "window_start"], "left")
        self.risk.upsert(risks.select(*self.risk.columns, F.lit(number).cast("long").alias("batch")), load, only_winners=False)
        for held in (came, seen, now):
            held.unpersist()

    @staticmethod
    def _windows(rows: DataFrame) -> DataFrame:
        return rows.withColumn("window_start", F.window("time_position", WINDOW).getField("start"))

    def rows(self) -> DataFrame:
        """Each aircraft row near an airport with that airport's latest weather of the hour before."""
        return self.joined.read().where(F.col("weather_dt").isNotNull())

    def risks(self) -> DataFrame:
        """The weather risk of each airport and window that has joined rows."""
        return self.risk.read().where(F.col("aircraft") > 0)


def run_flight_weather(aircraft: DataFrame, weather: DataFrame, tables: FlightWeather, checkpoint: str, trigger: dict) -> None:
    """Stream the messages of both feeds into ``tables``."""
    logs = {"aircraft": feeds.decode_aircraft(aircraft).where(feeds.AIRCRAFT.storable()),
            "weather": feeds.decode_weather(weather).where(feeds.WEATHER.storable())}

    def store(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            tables.apply(*(batch.where(F.col("log") == name).select(f"{name}.*") for name in logs), number)
        finally:
            batch.unpersist()

    query = unified_log(logs).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        drain(query)


def _run_stored(spark: SparkSession, root: str) -> FlightWeather:
    path = new_location(spark, "flight_weather")
    tables = FlightWeather(spark, path, read_table(spark, root, "airports"))
    feeds_read = (stored_messages(spark, root, f"{name}_messages") for name in ("aircraft", "weather"))
    run_flight_weather(*feeds_read, tables, f"{path}/checkpoint", {"availableNow": True})
    return tables


def live_flight_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft near an airport joined with the airport's latest live weather from the hour before, as a stream."""
    return _run_stored(spark, root).rows()


def live_airport_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and 15-minute window: aircraft, aircraft at risk and the weather risk level, as a stream."""
    return _run_stored(spark, root).risks()
