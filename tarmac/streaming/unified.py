"""Daily delay and weather figures per airport from one log of historical and live events.

Flight lines, station lines and weather messages run through one streaming job. Each kind has its own stored rows and
sums, and a later delivery of a flight or reading replaces its earlier share. Reading the figures joins the sums as they
stand, at any time while the job runs. Running the job from the start of the log into a new folder rebuilds them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.geo import with_nearest_airport
from tarmac.operators.keyed import KeyedTable
from tarmac.plans import feeds
from tarmac.plans.live import WEATHER_RADIUS_KM, serving_view
from tarmac.plans.weather import KM_PER_MILE, KNOTS_PER_MPH, MM_PER_INCH, station_airports
from tarmac.session import new_location
from tarmac.sources.tables import read_table, stream_table
from tarmac.streaming.revisions import RevisedSums
from tarmac.streaming.upserts import drain

DAY = ["airport_code", "date"]
FLIGHT_SUMS = ["flights", "delayed", "delay_sum", "delay_n"]
KNOTS_PER_MS = 1.943844
MEASURES = ["temperature", "wind", "visibility", "precipitation"]
WEATHER_SUMS = ["readings", "storms", *[f"{m}_{part}" for m in MEASURES for part in ("sum", "n")]]


def _count(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def flight_shares(flights: DataFrame) -> DataFrame:
    delay = F.col("retraso_llegada")
    return flights.where("codigo_aeropuerto_origen is not null and fecha_vuelo is not null").select(
        F.col("codigo_aeropuerto_origen").alias("airport_code"), F.col("fecha_vuelo").alias("date"), F.lit(1).cast("long").alias("flights"),
        _count(delay > 15).alias("delayed"), F.coalesce(delay, F.lit(0)).cast("long").alias("delay_sum"), _count(delay.isNotNull()).alias("delay_n"))


def weather_shares(rows: DataFrame, time: str, storm: Column, measures: list[Column]) -> DataFrame:
    """One share for each row that has an airport; ``measures`` come in the order of ``MEASURES``."""
    sums = [part for m, name in zip(measures, MEASURES) for part in (
        F.coalesce(m.cast("double"), F.lit(0.0)).alias(f"{name}_sum"), _count(m.isNotNull()).alias(f"{name}_n"))]
    return rows.where("airport_code is not null").select(
        "airport_code", F.to_date(time).alias("date"), F.lit(1).cast("long").alias("readings"), _count(storm).alias("storms"), *sums)


def _sums(spark: SparkSession, path: str, spec: feeds.FeedSpec, columns: list[str], sums: list[str], shares) -> RevisedSums:
    table = KeyedTable(spark, f"{path}/rows", list(spec.key), list(spec.order), [*spec.key, *columns])
    return RevisedSums(table, f"{path}/days", DAY, sums, shares)


def live_weather_sums(spark: SparkSession, path: str, airports: DataFrame) -> RevisedSums:
    """Daily sums per airport of the live observations near it, kept below ``path``."""
    def live_shares(observations: DataFrame) -> DataFrame:
        placed = with_nearest_airport(observations, airports, "lat", "lon", WEATHER_RADIUS_KM)
        rain, snow = F.col("rain_1h").cast("double"), F.col("snow_1h").cast("double")
        precipitation = F.coalesce(rain + snow, rain, snow)
        return weather_shares(placed, "dt", F.col("weather_main") == "Thunderstorm", [F.col("temp"), F.col("wind_speed"), F.col("visibility"), precipitation])

    return _sums(spark, path, feeds.WEATHER, ["temp", "wind_speed", "visibility", "rain_1h", "snow_1h", "weather_main"], WEATHER_SUMS, live_shares)


def unified_sums(spark: SparkSession, path: str, stations: DataFrame, airports: DataFrame) -> dict[str, RevisedSums]:
    """The sums of each kind of event, kept below ``path``. ``stations`` names the airport that each station serves."""
    def station_shares(readings: DataFrame) -> DataFrame:
        placed = readings.join(stations, F.col("estacion_m") == F.col("_station"))
        return weather_shares(placed, "fecha_medicion", F.col("raw_weather").contains("TS"),
                              [F.col(c) for c in ("temp_ambiente", "velocidad_viento", "visibilidad", "precipitacion")])

    return {
        "flights": _sums(spark, f"{path}/flights", feeds.SAMPLES, ["codigo_aeropuerto_origen", "fecha_vuelo", "retraso_llegada"], FLIGHT_SUMS, flight_shares),
        "stations": _sums(spark, f"{path}/stations", feeds.STATIONS, ["temp_ambiente", "velocidad_viento", "visibilidad", "precipitacion", "raw_weather"], WEATHER_SUMS, station_shares),
        "live": live_weather_sums(spark, f"{path}/live", airports)}


def unified_log(logs: dict[str, DataFrame]) -> DataFrame:
    """Streams with different columns as one: ``log`` names a row's stream, whose column of that name holds the row."""
    parts = []
    for name, rows in logs.items():
        other = [F.lit(None).cast(logs[o].schema).alias(o) for o in logs if o != name]
        parts.append(rows.select(F.lit(name).alias("log"), F.struct(*rows.columns).alias(name), *other))
    return reduce(DataFrame.unionByName, parts)


def run_unified(flights: DataFrame, readings: DataFrame, messages: DataFrame, sums: dict[str, RevisedSums], checkpoint: str, trigger: dict) -> None:
    """Stream the raw events of all three logs into ``sums``."""
    typed = {"flights": (feeds.SAMPLES, feeds.flight_samples(flights)),
             "stations": (feeds.STATIONS, feeds.station_observations(readings, keep_raw_weather=True)),
             "live": (feeds.WEATHER, feeds.decode_weather(messages))}
    log = unified_log({n: rows.where(spec.storable()).select(*sums[n].rows.columns, *spec.order) for n, (spec, rows) in typed.items()})

    def store(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            for name, kept in sums.items():
                rows = batch.where(F.col("log") == name).select(f"{name}.*")
                if not rows.isEmpty():
                    kept.apply(rows, f"b{number:012d}")
        finally:
            batch.unpersist()

    query = log.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        drain(query)


def _now(sums: RevisedSums) -> DataFrame:
    """The sums as they stand; no rows before the first micro-batch."""
    found = sums.read()
    if found is None:
        columns = ", ".join(f"{s} {'double' if s.endswith('_sum') and s != 'delay_sum' else 'long'}" for s in sums.sums)
        found = sums.rows.spark.createDataFrame([], f"airport_code string, date date, {columns}")
    return found


def _mean(name: str) -> Column:
    return F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n"))


def _days(sums: RevisedSums, temperature: Column, knots: float, km: float, mm: float) -> DataFrame:
    """Daily weather from its sums, with the factors that turn the feed's units into the view's."""
    rain = F.when(F.col("precipitation_n") > 0, F.col("precipitation_sum"))
    return _now(sums).select(*DAY, temperature.alias("temperature_c"), (_mean("wind") * knots).alias("wind_speed_kt"), (_mean("visibility") * km).alias("visibility_km"),
                             (rain * mm).alias("precip_mm"), (F.col("storms") > 0).cast("int").alias("storm_flag"))


def station_days(sums: RevisedSums) -> DataFrame:
    return _days(sums, (_mean("temperature") - 32) * 5 / 9, KNOTS_PER_MPH, KM_PER_MILE, MM_PER_INCH)


def live_days(sums: RevisedSums) -> DataFrame:
    return _days(sums, _mean("temperature") - 273.15, KNOTS_PER_MS, 0.001, 1.0)


def daily_figures(sums: dict[str, RevisedSums]) -> DataFrame:
    """One row per airport and day with flights or weather, as of now. Station readings go before live observations."""
    flights = _now(sums["flights"]).select(*DAY, "flights", "delayed", F.try_divide("delay_sum", "delay_n").alias("mean_arrival_delay"))
    weather = serving_view(station_days(sums["stations"]), live_days(sums["live"])).drop("source")
    return flights.join(weather, DAY, "full").fillna(0, ["flights", "delayed"])


def unified_log_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily flights, delays and weather per airport from the whole log of historical and live events, as a keyed table."""
    path = new_location(spark, "unified_log")
    sums = unified_sums(spark, path, station_airports(spark, root), read_table(spark, root, "airports"))
    run_unified(stream_table(spark, root, "flight_samples"), stream_table(spark, root, "station_readings"),
                stream_table(spark, root, "weather_messages"), sums, f"{path}/checkpoint", {"availableNow": True})
    figures = KeyedTable(spark, f"{path}/figures", DAY, ["version"])
    figures.upsert(daily_figures(sums).withColumn("version", F.lit(0)), only_winners=False)
    return figures.read()
