"""What weather costs: complete weather per airport and day, the effect of storms, and where weather delays begin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.cleaning import safe_ratio
from tarmac.functions.geo import EARTH_RADIUS_KM, airports_within
from tarmac.plans.flights import _DISTINCT_FLIGHTS_SQL, bounded_broadcast, distinct_flights
from tarmac.plans.warehouse import FLIGHT_SAMPLES_LOAD_SQL, samples_table
from tarmac.plans.weather import (DAILY_AIRPORT_WEATHER_SQL, STATION_WEATHER_LOAD_SQL, daily_airport_weather, daily_weather_frame,
                                  station_airports, stations_table, stations_with_raw_weather)
from tarmac.session import new_location
from tarmac.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2022-01-01", "2023-12-31"
# How far a station may be from an airport to stand in for its own, in km.
NEARBY_KM = 100.0
WEATHER = ["temperature_c", "wind_speed_kt", "wind_direction_deg", "visibility_km", "precip_mm", "storm_flag", "conditions"]
# Minutes from which a flight is late.
LATE = 15


# --- complete weather history -------------------------------------------------------

def complete_weather(own: DataFrame, by_station: DataFrame, stations: DataFrame, airports: DataFrame, first: str, last: str) -> DataFrame:
    """Daily weather for every airport and day from ``first`` to ``last``.

    ``own`` has the days of the airports' stations. Other days come from the nearest station within ``NEARBY_KM`` that has
    readings, taken from ``by_station``: its weather per ``station`` and ``date``. Days without either have NULLs.
    """
    days = airports.select("airport_code", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    history = days.join(own.select("airport_code", "date", F.struct(*WEATHER).alias("own")), ["airport_code", "date"], "left")
    near = airports_within(stations.select("station", "latitude", "longitude"), airports, "latitude", "longitude", NEARBY_KM)
    near = bounded_broadcast(near.select("station", "airport_code", "distance_km"))
    others = by_station.where(F.col("date").between(first, last)).join(near, "station").join(own, ["airport_code", "date"], "left_anti")
    nearest = others.groupBy("airport_code", "date").agg(F.min(F.struct("distance_km", "station", F.struct(*WEATHER).alias("weather"))).alias("near"))
    history = history.join(nearest, ["airport_code", "date"], "left")
    source = F.when(F.col("own").isNotNull(), "own").when(F.col("near").isNotNull(), "nearby").otherwise("none")
    weather = F.when(F.col("own").isNotNull(), F.col("own")).otherwise(F.col("near.weather"))
    return history.select("airport_code", "date", source.alias("source"), "near.station", "near.distance_km", weather.alias("w")).select(
        "airport_code", "date", "source", "station", "distance_km", "w.*")


def airport_weather_history(spark: SparkSession, root: str) -> DataFrame:
    """Two years of daily weather without gaps in the calendar, as a stored table with one row per airport and day.

    ``source`` tells whether a day's weather is the airport's own, that of a station ``nearby``, or unknown.
    """
    stations = read_table(spark, root, "weather_stations")
    each = bounded_broadcast(stations.select(F.col("station").alias("_station"), F.col("station").alias("airport_code")))
    by_station = daily_weather_frame(stations_with_raw_weather(spark, root), each).withColumnRenamed("airport_code", "station")
    path = new_location(spark, "airport_weather_history")
    complete_weather(daily_airport_weather(spark, root), by_station, stations, read_table(spark, root, "airports"),
                     FIRST_DAY, LAST_DAY).write.parquet(path)
    return spark.read.parquet(path)


# --- storms ---------------------------------------------------------------------------

def storms(daily: DataFrame) -> DataFrame:
    """Unbroken runs of days with a storm per airport. A day without weather ends a run."""
    stormy = daily.where("storm_flag = 1").select("airport_code", "date")
    # Within a run, dates and row numbers grow alike.
    number = F.row_number().over(Window.partitionBy("airport_code").orderBy("date"))
    runs = stormy.withColumn("_run", F.date_sub("date", number))
    return runs.groupBy("airport_code", "_run").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")).drop("_run")


def storm_costs(daily: DataFrame, flights: DataFrame) -> DataFrame:
    """Each storm's cancelled and late departures, and how many its airport's days without storm would lead one to expect.

    ``flights`` has ``flights``, ``cancelled`` and ``late`` per ``airport_code`` and ``date``.
    """
    counts = ["flights", "cancelled", "late"]
    known = flights.join(daily.select("airport_code", "date", "storm_flag"), ["airport_code", "date"])
    calm = known.where("storm_flag = 0").groupBy("airport_code").agg(*[F.sum(c).alias(f"calm_{c}") for c in counts])
    found = storms(daily)
    days = found.select("*", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    cost = days.join(flights, ["airport_code", "date"], "left").groupBy("airport_code", "first_day", "last_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])
    expected = [(F.col("flights") * safe_ratio(F.col(f"calm_{c}"), F.col("calm_flights"))).alias(f"expected_{c}") for c in counts[1:]]
    return cost.join(calm, "airport_code", "left").select("airport_code", "first_day", "last_day", *counts, *expected)


def storm_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each storm cost an airport in cancelled and late departures, beside what calm days would lead one to expect.

    Flights name only a city, so they count for every airport of their origin city.
    """
    airports = bounded_broadcast(read_table(spark, root, "airports").select("airport_code", F.lower("city").alias("_city")))
    per_city = distinct_flights(spark, root).groupBy(F.lower("ciudad_origen").alias("_city"), F.col("fecha_vuelo").alias("date")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelado").alias("cancelled"),
        F.count_if(~F.col("cancelado") & (F.col("retraso_salida") > LATE)).alias("late"))
    daily = daily_airport_weather(spark, root).join(airports, "airport_code", "left_semi")
    return storm_costs(daily, per_city.join(airports, "_city").drop("_city"))


# --- where weather delays begin ---------------------------------------------------------

def delay_origins(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Per airport, its weather-delayed flights by where the weather was bad: here, elsewhere, at both ends or at neither.

    ``flights`` has ``id_vuelo``, both airports and the scheduled and real times. ``readings`` has ``airport_code``, ``at``
    and ``bad``. An end's weather counts from an hour before the scheduled time to the real one. A flight with one bad end
    counts there even if nothing is known of the other.
    """
    def end(name: str, airport: str, planned: str, real: str):
        return F.struct(F.lit(name).alias("end"), F.col(airport).alias("airport_code"), (F.col(planned) - F.expr("interval 1 hour")).alias("since"),
                        F.greatest(planned, F.coalesce(real, planned)).alias("until"))

    ends = flights.select("id_vuelo", F.explode(F.array(
        end("origin", "codigo_aeropuerto_origen", "salida_programada", "salida_real"),
        end("destination", "codigo_aeropuerto_destino", "llegada_programada", "llegada_real"))).alias("e")).select("id_vuelo", "e.*")
    # Flights and readings meet by airport and hour, so that no flight is compared with a whole day.
    hours = ends.where("since is not null").withColumn("_hour", F.explode(F.sequence(
        F.date_trunc("hour", "since"), F.date_trunc("hour", "until"), F.expr("interval 1 hour"))))
    seen = readings.groupBy("airport_code", "at").agg(F.max("bad").alias("bad")).withColumn("_hour", F.date_trunc("hour", "at"))
    met = hours.join(seen, ["airport_code", "_hour"]).where(F.col("at").between(F.col("since"), F.col("until")))
    weather = met.groupBy("id_vuelo").agg(*[F.max(F.when(F.col("end") == e, F.col("bad"))).alias(e) for e in ("origin", "destination")])
    both = flights.join(weather, "id_vuelo", "left").select(F.explode(F.array(
        F.struct(F.col("codigo_aeropuerto_origen").alias("airport"), F.col("origin").alias("here"), F.col("destination").alias("there")),
        F.struct(F.col("codigo_aeropuerto_destino").alias("airport"), F.col("destination").alias("here"), F.col("origin").alias("there")))).alias("f")).select("f.*")
    bad_here, bad_there = (F.coalesce(F.col(c), F.lit(False)) for c in ("here", "there"))
    kind = (F.when(bad_here & bad_there, "both").when(bad_here, "here").when(bad_there, "elsewhere")
            .when(F.col("here").isNotNull() & F.col("there").isNotNull(), "neither").otherwise("unknown"))
    return both.select("airport", kind.alias("kind")).groupBy("airport").agg(
        F.count(F.lit(1)).alias("weather_delays"), *[F.count_if(F.col("kind") == k).alias(k) for k in ("here", "elsewhere", "both", "neither", "unknown")])


def weather_delay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, how many weather-delayed flights trace back to bad weather there, at the other end, at both or at neither."""
    origin, destination = F.col("codigo_aeropuerto_origen"), F.col("codigo_aeropuerto_destino")
    delayed = samples_table(spark, root).where((F.col("retraso_llegada") > LATE) & (F.col("causa_retraso") == "WEATHER") & (origin != destination))
    stations = station_airports(spark, root)
    readings = stations_table(spark, root).where("tipo_condicion_climatica is not null").join(stations, F.col("estacion_m") == F.col("_station"))
    return delay_origins(delayed, readings.select("airport_code", F.col("fecha_medicion").alias("at"), (F.col("tipo_condicion_climatica") != 0).alias("bad")))


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

_STATION_DAYS_SQL = DAILY_AIRPORT_WEATHER_SQL.replace("s.airport_code, CAST", "s.station AS airport_code, CAST").replace(
    "WHERE s.airport_code IS NOT NULL", "WHERE true")

AIRPORT_WEATHER_HISTORY_SQL = (
    f"WITH own AS ({DAILY_AIRPORT_WEATHER_SQL}), st AS ({_STATION_DAYS_SQL}), "
    "near AS (SELECT * FROM (SELECT a.airport_code AS airport, s.station, "
    f"2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin(radians(a.latitude - s.latitude) / 2), 2) + cos(radians(a.latitude)) "
    "* cos(radians(s.latitude)) * pow(sin(radians(a.longitude - s.longitude) / 2), 2)))) AS distance_km "
    f"FROM airports a, weather_stations s) WHERE distance_km <= {NEARBY_KM}), "
    "best AS (SELECT n.airport, n.distance_km, n.station, st.* EXCLUDE (airport_code) FROM near n JOIN st ON st.airport_code = n.station "
    "QUALIFY row_number() OVER (PARTITION BY n.airport, st.date ORDER BY n.distance_km, n.station) = 1), "
    f"days AS (SELECT airport_code, CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS date FROM airports) "
    "SELECT d.airport_code, d.date, CASE WHEN o.date IS NOT NULL THEN 'own' WHEN b.date IS NOT NULL THEN 'nearby' ELSE 'none' END AS source, "
    "CASE WHEN o.date IS NULL THEN b.station END AS station, CASE WHEN o.date IS NULL THEN b.distance_km END AS distance_km, "
    + ", ".join(f"CASE WHEN o.date IS NOT NULL THEN o.{c} ELSE b.{c} END AS {c}" for c in WEATHER)
    + " FROM days d LEFT JOIN own o ON o.airport_code = d.airport_code AND o.date = d.date "
    "LEFT JOIN best b ON b.airport = d.airport_code AND b.date = d.date"
)

STORM_IMPACT_SQL = (
    f"WITH daily AS (SELECT * FROM ({DAILY_AIRPORT_WEATHER_SQL}) WHERE airport_code IN (SELECT airport_code FROM airports)), "
    "f AS (SELECT a.airport_code, x.fecha_vuelo AS date, x.cancelado AS cancelled, NOT x.cancelado AND coalesce(x.retraso_salida > 15, false) AS late "
    f"FROM ({_DISTINCT_FLIGHTS_SQL}) x JOIN airports a ON lower(a.city) = lower(x.ciudad_origen)), "
    "storm AS (SELECT airport_code, min(date) AS first_day, max(date) AS last_day FROM (SELECT airport_code, date, "
    "date - CAST(row_number() OVER (PARTITION BY airport_code ORDER BY date) AS INTEGER) AS run FROM daily WHERE storm_flag = 1) GROUP BY airport_code, run), "
    "calm AS (SELECT airport_code, avg(CAST(cancelled AS INTEGER)) AS c, avg(CAST(late AS INTEGER)) AS l FROM f JOIN daily USING (airport_code, date) "
    "WHERE storm_flag = 0 GROUP BY airport_code) "
    "SELECT s.airport_code, s.first_day, s.last_day, count(f.date) AS flights, count(*) FILTER (WHERE f.cancelled) AS cancelled, "
    "count(*) FILTER (WHERE f.late) AS late, count(f.date) * any_value(calm.c) AS expected_cancelled, count(f.date) * any_value(calm.l) AS expected_late "
    "FROM storm s LEFT JOIN f ON f.airport_code = s.airport_code AND f.date BETWEEN s.first_day AND s.last_day "
    "LEFT JOIN calm ON calm.airport_code = s.airport_code GROUP BY ALL"
)


def _end_sql(airport: str, planned: str, real: str) -> str:
    return (f"(SELECT bool_or(r.c <> 0) FROM r WHERE r.airport_code = f.{airport} AND r.t BETWEEN f.{planned} - INTERVAL 1 HOUR "
            f"AND greatest(f.{planned}, coalesce(f.{real}, f.{planned})))")


WEATHER_DELAY_ATTRIBUTION_SQL = (
    "WITH r AS (SELECT s.airport_code, x.fecha_medicion AS t, x.tipo_condicion_climatica AS c "
    f"FROM ({STATION_WEATHER_LOAD_SQL}) x JOIN weather_stations s ON s.station = x.estacion_m), "
    f"f AS (SELECT * FROM ({FLIGHT_SAMPLES_LOAD_SQL}) WHERE retraso_llegada > 15 AND causa_retraso = 'WEATHER' "
    "AND codigo_aeropuerto_origen <> codigo_aeropuerto_destino), "
    "e AS (SELECT codigo_aeropuerto_origen AS o, codigo_aeropuerto_destino AS d, "
    f"{_end_sql('codigo_aeropuerto_origen', 'salida_programada', 'salida_real')} AS ob, "
    f"{_end_sql('codigo_aeropuerto_destino', 'llegada_programada', 'llegada_real')} AS db FROM f), "
    "b AS (SELECT o AS airport, ob AS here, db AS there FROM e UNION ALL SELECT d, db, ob FROM e) "
    "SELECT airport, count(*) AS weather_delays, count(*) FILTER (WHERE here AND there IS NOT TRUE) AS here, "
    "count(*) FILTER (WHERE there AND here IS NOT TRUE) AS elsewhere, count(*) FILTER (WHERE here AND there) AS both, "
    "count(*) FILTER (WHERE NOT here AND NOT there) AS neither, "
    "count(*) FILTER (WHERE here IS NOT TRUE AND there IS NOT TRUE AND (here IS NULL OR there IS NULL)) AS unknown FROM b GROUP BY airport"
)
