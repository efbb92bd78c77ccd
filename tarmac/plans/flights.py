"""Analyses of detailed and sampled flights.

Detailed flights are first reduced to one row per flight, keyed by date,
origin, airline, destination and scheduled departure (NULLs equal), the
latest delivery winning. Airports of origin cities come from the fixed
airport list, matched case-insensitively in a map-side join after a size
check. Per-group distributions use Spark's percentile aggregates, whose
buffers hold value counts, so a busy airport never holds its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.cleaning import safe_ratio
from tarmac.functions.sqltext import sql_clock, sql_date, sql_duration, sql_int, sql_latest, sql_ratio
from tarmac.operators.keyed import latest_by_key
from tarmac.plans import feeds
from tarmac.plans.warehouse import FLIGHT_SAMPLES_LOAD_SQL, keyed_rows, samples_table
from tarmac.sources.tables import read_table

# Largest reference table joined map-side.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted size is within ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def distinct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Detailed flights, one per (date, origin, airline, destination, scheduled departure)."""
    spec = feeds.FLIGHTS_WIDE
    typed = spec.typer(read_table(spark, root, "flight_records")).where(spec.valid())
    return latest_by_key(typed.select(*feeds.FLIGHTS.columns, *spec.order), spec.key, spec.order).drop(*spec.order)


def flights_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of the detailed flight load (date, origin city, airline key)."""
    return keyed_rows(read_table(spark, root, "flight_records"), feeds.FLIGHTS)


def city_airports(airports: DataFrame) -> DataFrame:
    """Airport code per lower-cased city; a city served by several airports takes the smallest code."""
    return (airports.groupBy(F.lower("city").alias("_city"))
                    .agg(F.min("airport_code").alias("airport")))


def monthly_from_flights(spark: SparkSession, root: str) -> DataFrame:
    """The monthly airport-and-carrier delay table built from detailed flights."""
    flights = distinct_flights(spark, root)
    cities = bounded_broadcast(city_airports(read_table(spark, root, "airports")))
    f = flights.join(cities, F.lower(flights["ciudad_origen"]) == cities["_city"], "left")
    cancelled = F.col("cancelado")
    diverted = F.col("desviado") & ~cancelled
    arrived = ~F.col("desviado") & ~cancelled
    del15 = arrived & (F.col("retraso_llegada") > 15)
    causes = [("retraso_clima", "weather_delay"), ("retraso_nas", "nas_delay"),
              ("retraso_aerolinea", "carrier_delay"), ("retraso_aeronave_tardia", "late_aircraft_delay"),
              ("retraso_seguridad", "security_delay")]
    return f.groupBy(F.year("fecha_vuelo").alias("year"), F.month("fecha_vuelo").alias("month"),
                     "airport", F.col("aerolinea").alias("carrier")).agg(
        F.count_if(arrived).alias("arr_flights"),
        F.count_if(del15).alias("arr_del15"),
        F.count_if(cancelled).alias("arr_cancelled"),
        F.count_if(diverted).alias("arr_diverted"),
        F.sum(F.when(del15, F.col("retraso_llegada"))).cast("bigint").alias("arr_delay"),
        *[F.coalesce(F.sum(F.when(del15, F.col(src))), F.lit(0.0)).cast("double").alias(dst) for src, dst in causes])


def cancellation_reasons_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled and diverted counts per airline and cancellation code."""
    g = distinct_flights(spark, root).groupBy("aerolinea", "codigo_cancelacion").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelado").alias("cancelled"),
        F.count_if("desviado").alias("diverted"))
    airline_flights = F.sum("flights").over(Window.partitionBy("aerolinea"))
    return g.select("*", safe_ratio(F.col("cancelled"), airline_flights).alias("cancel_share"))


CAUSE_SHARES = [("retraso_clima", "weather_share"), ("retraso_nas", "nas_share"),
                ("retraso_aerolinea", "carrier_share"), ("retraso_aeronave_tardia", "late_aircraft_share"),
                ("retraso_seguridad", "security_share")]


def cause_share_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Share of delay minutes by cause for each origin city."""
    g = distinct_flights(spark, root).groupBy("ciudad_origen").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(src).cast("double").alias(src) for src, _ in CAUSE_SHARES])
    total = None
    for src, _ in CAUSE_SHARES:
        total = F.col(src) if total is None else total + F.col(src)
    g = g.withColumn("cause_minutes", total)
    return g.select("ciudad_origen", "flights", "cause_minutes",
                    *[safe_ratio(F.col(src), F.col("cause_minutes")).alias(dst) for src, dst in CAUSE_SHARES])


def _roll(arrival: Column, departure: Column) -> Column:
    return F.when(arrival < departure, arrival + F.expr("INTERVAL 1 DAY")).otherwise(arrival)


def overnight_arrival_fix(spark: SparkSession, root: str) -> DataFrame:
    """Stored flights whose arrival clock precedes departure get the arrival on the next day."""
    f = flights_table(spark, root)
    sched = _roll(F.col("llegada_programada"), F.col("salida_programada"))
    actual = _roll(F.col("llegada_real"), F.col("salida_real"))
    moved = (F.coalesce(F.col("llegada_programada") < F.col("salida_programada"), F.lit(False))
             | F.coalesce(F.col("llegada_real") < F.col("salida_real"), F.lit(False)))
    return f.select("fecha_vuelo", "ciudad_origen", "aerolinea", "salida_programada",
                    sched.alias("llegada_programada_fixed"), "salida_real",
                    actual.alias("llegada_real_fixed"), moved.alias("overnight"))


# --- sampled flights -------------------------------------------------------------

def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay mean, median, 90th percentile and late share by airport, airline, route and hour.

    Each row is exploded into its (dimension, value) pairs so that one
    aggregation computes all four breakdowns.
    """
    s = samples_table(spark, root).where(F.col("retraso_llegada").isNotNull())
    o, d = F.col("codigo_aeropuerto_origen"), F.col("codigo_aeropuerto_destino")
    dims = F.array(
        F.struct(F.lit("airport").alias("dimension"), o.alias("value")),
        F.struct(F.lit("airline").alias("dimension"), F.col("aerolinea").alias("value")),
        F.struct(F.lit("route").alias("dimension"), F.concat(o, F.lit("-"), d).alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("salida_programada").cast("string").alias("value")))
    long = s.select(F.explode(dims).alias("d"), "retraso_llegada").where(F.col("d.value").isNotNull())
    delay = F.col("retraso_llegada")
    return long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(delay).alias("mean_delay"),
        F.percentile(delay, 0.5).alias("median_delay"), F.percentile(delay, 0.9).alias("p90_delay"),
        F.avg((delay > 15).cast("double")).alias("late_share"))


def airport_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per origin airport.

    A quantile sketch with relative rank error 1/10000 per group keeps memory
    bounded however many flights an airport has.
    """
    s = samples_table(spark, root).where(F.col("retraso_llegada").isNotNull()
                                          & F.col("codigo_aeropuerto_origen").isNotNull())
    q = F.percentile_approx("retraso_llegada", [0.5, 0.9, 0.99], 10000)
    g = s.groupBy(F.col("codigo_aeropuerto_origen").alias("airport")).agg(
        F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return g.select("airport", "flights", *[F.get("q", i).cast("int").alias(n) for i, n in
                                             enumerate(["p50", "p90", "p99"])])


def hourly_departure_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay by scheduled weekday (1 Monday .. 7 Sunday) and hour."""
    s = samples_table(spark, root).where(F.col("salida_programada").isNotNull())
    dep = F.col("retraso_salida")
    g = s.groupBy((F.weekday("salida_programada") + 1).alias("weekday"),
                  F.hour("salida_programada").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.count(dep).alias("departed"),
        F.avg(dep).alias("mean_departure_delay"), F.count_if(dep > 15).alias("_late"))
    return g.select("weekday", "hour", "flights", "departed", "mean_departure_delay",
                    safe_ratio("_late", "departed").alias("late_share"))


def route_delay_ranking(spark: SparkSession, root: str, top: int = 20, min_flights: int = 50) -> DataFrame:
    """The ``top`` routes by late-arrival share among routes with at least ``min_flights`` flights."""
    s = samples_table(spark, root).where(F.col("codigo_aeropuerto_origen").isNotNull()
                                          & F.col("codigo_aeropuerto_destino").isNotNull()
                                          & F.col("retraso_llegada").isNotNull())
    g = s.groupBy(F.col("codigo_aeropuerto_origen").alias("origin_airport"),
                  F.col("codigo_aeropuerto_destino").alias("dest_airport")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("retraso_llegada") > 15).cast("double")).alias("delay_rate"),
        F.avg("retraso_llegada").alias("mean_delay")).where(F.col("flights") >= min_flights)
    order = [F.col("delay_rate").desc(), F.col("flights").desc(), F.col("origin_airport").asc(),
             F.col("dest_airport").asc()]
    best = g.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "origin_airport", "dest_airport", "flights", "delay_rate", "mean_delay")


def rolling_delay_rate(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day late-arrival share per origin airport for each day with flights.

    Flights are first counted per airport and day, so the window runs over
    at most one row per day whatever the airport's traffic.
    """
    s = samples_table(spark, root).where(F.col("codigo_aeropuerto_origen").isNotNull()
                                          & F.col("fecha_vuelo").isNotNull()
                                          & F.col("retraso_llegada").isNotNull())
    daily = s.groupBy(F.col("codigo_aeropuerto_origen").alias("airport"), F.col("fecha_vuelo").alias("day")).agg(
        F.count(F.lit(1)).alias("day_flights"), F.count_if(F.col("retraso_llegada") > 15).alias("_late"))
    w = (Window.partitionBy("airport").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    out = daily.select("airport", "day", "day_flights",
                       F.sum("day_flights").over(w).alias("window_flights"),
                       F.sum("_late").over(w).alias("window_late"))
    return out.select("*", safe_ratio("window_late", "window_flights").alias("rate"))


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

_ARRIVED_SQL = f"SELECT * FROM ({FLIGHT_SAMPLES_LOAD_SQL}) WHERE retraso_llegada IS NOT NULL"
_DIST_MEASURES_SQL = ("count(*) AS flights, avg(retraso_llegada) AS mean_delay, "
                      "quantile_cont(retraso_llegada, 0.5) AS median_delay, "
                      "quantile_cont(retraso_llegada, 0.9) AS p90_delay, "
                      "avg(CAST(retraso_llegada > 15 AS DOUBLE)) AS late_share")

DELAY_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, {value} AS value, {_DIST_MEASURES_SQL} FROM ({_ARRIVED_SQL}) "
    f"WHERE {value} IS NOT NULL GROUP BY {value}"
    for dim, value in [("airport", "codigo_aeropuerto_origen"), ("airline", "aerolinea"),
                       ("route", "codigo_aeropuerto_origen || '-' || codigo_aeropuerto_destino"),
                       ("hour", "CAST(hour(salida_programada) AS VARCHAR)")])

HOURLY_DEPARTURE_DELAY_PROFILE_SQL = (
    "SELECT isodow(salida_programada) AS weekday, hour(salida_programada) AS hour, count(*) AS flights, "
    "count(retraso_salida) AS departed, avg(retraso_salida) AS mean_departure_delay, "
    f"{sql_ratio('count(*) FILTER (WHERE retraso_salida > 15)', 'count(retraso_salida)')} AS late_share "
    f"FROM ({FLIGHT_SAMPLES_LOAD_SQL}) WHERE salida_programada IS NOT NULL GROUP BY ALL"
)

ROUTE_DELAY_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, flights DESC, origin_airport, dest_airport) AS INTEGER)"
    " AS rank, origin_airport, dest_airport, flights, delay_rate, mean_delay FROM ("
    "SELECT codigo_aeropuerto_origen AS origin_airport, codigo_aeropuerto_destino AS dest_airport, "
    "count(*) AS flights, avg(CAST(retraso_llegada > 15 AS DOUBLE)) AS delay_rate, avg(retraso_llegada) AS mean_delay "
    f"FROM ({_ARRIVED_SQL}) WHERE codigo_aeropuerto_origen IS NOT NULL AND codigo_aeropuerto_destino IS NOT NULL "
    "GROUP BY ALL HAVING count(*) >= 50) ORDER BY rank LIMIT 20"
)

ROLLING_DELAY_RATE_SQL = (
    "SELECT airport, day, day_flights, window_flights, window_late, "
    "CAST(window_late AS DOUBLE) / window_flights AS rate FROM (SELECT airport, day, day_flights, "
    "sum(day_flights) OVER w AS window_flights, sum(late) OVER w AS window_late FROM ("
    "SELECT codigo_aeropuerto_origen AS airport, fecha_vuelo AS day, count(*) AS day_flights, "
    f"count(*) FILTER (WHERE retraso_llegada > 15) AS late FROM ({_ARRIVED_SQL}) "
    "WHERE codigo_aeropuerto_origen IS NOT NULL AND fecha_vuelo IS NOT NULL GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY airport ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))"
)

_FLIGHTS_TYPED_SQL = (
    f"SELECT batch_id, line_no, {sql_date('Flight_Date')} AS fecha_vuelo, trim(Origin_City) AS ciudad_origen, "
    "trim(Airline_Name) AS aerolinea, trim(Destination_City) AS ciudad_destino, "
    "coalesce(Diverted_Flag = 'Diverted', false) AS desviado, "
    "coalesce(Cancelled_Flag <> 'Not Cancelled', false) AS cancelado, "
    "CASE WHEN coalesce(Cancelled_Flag <> 'Not Cancelled', false) THEN Cancellation_Code END AS codigo_cancelacion, "
    + ", ".join(f"{sql_clock(sql_date('Flight_Date'), src)} AS {dst}" for src, dst in [
        ("Scheduled_Departure_Time", "salida_programada"), ("Actual_Departure_Time", "salida_real"),
        ("Scheduled_Arrival_Time", "llegada_programada"), ("Actual_Arrival_Time", "llegada_real")]) + ", "
    + ", ".join(f"{sql_int(src)} AS {dst}" for src, dst in [
        ("Departure_Delay_Minutes", "retraso_salida"), ("Arrival_Delay_Minutes", "retraso_llegada"),
        ("Scheduled_Elapsed_Time_Minutes", "tiempo_programado_vuelo"),
        ("Actual_Elapsed_Time_Minutes", "tiempo_real_vuelo")]) + ", "
    + ", ".join(f"{sql_duration(src)} AS {dst}" for src, dst in [
        ("Weather_Delay_HH_MM", "retraso_clima"), ("NAS_Delay_HH_MM", "retraso_nas"),
        ("Carrier_Delay_HH_MM", "retraso_aerolinea"), ("Late_Aircraft_Delay_HH_MM", "retraso_aeronave_tardia"),
        ("Security_Delay_HH_MM", "retraso_seguridad")])
    + " FROM flight_records"
)

FLIGHT_DETAILS_LOAD_SQL = (
    "SELECT * EXCLUDE (batch_id, line_no) FROM (" + sql_latest(
        f"SELECT * FROM ({_FLIGHTS_TYPED_SQL}) WHERE fecha_vuelo IS NOT NULL AND ciudad_origen IS NOT NULL "
        "AND aerolinea IS NOT NULL", ", ".join(feeds.FLIGHTS.key),
        [c for c in feeds.FLIGHTS.columns if c not in feeds.FLIGHTS.key]) + ")"
)

_DISTINCT_FLIGHTS_SQL = (
    "SELECT * EXCLUDE (batch_id, line_no) FROM (" + sql_latest(
        f"SELECT * FROM ({_FLIGHTS_TYPED_SQL}) WHERE fecha_vuelo IS NOT NULL AND ciudad_origen IS NOT NULL",
        ", ".join(feeds.FLIGHTS_WIDE.key),
        [c for c in feeds.FLIGHTS.columns if c not in feeds.FLIGHTS_WIDE.key]) + ")"
)

FLIGHT_DETAILS_WIDE_LOAD_SQL = f"SELECT {', '.join(feeds.FLIGHTS_WIDE.columns)} FROM ({_DISTINCT_FLIGHTS_SQL})"

CANCELLATION_REASONS_BY_CARRIER_SQL = (
    "SELECT aerolinea, codigo_cancelacion, count(*) AS flights, count(*) FILTER (WHERE cancelado) AS cancelled, "
    "count(*) FILTER (WHERE desviado) AS diverted, CAST(count(*) FILTER (WHERE cancelado) AS DOUBLE) "
    "/ sum(count(*)) OVER (PARTITION BY aerolinea) AS cancel_share "
    f"FROM ({_DISTINCT_FLIGHTS_SQL}) GROUP BY aerolinea, codigo_cancelacion"
)

CAUSE_SHARE_BY_AIRPORT_SQL = (
    "SELECT ciudad_origen, flights, cause_minutes, "
    + ", ".join(f"{sql_ratio(src, 'cause_minutes')} AS {dst}" for src, dst in CAUSE_SHARES)
    + " FROM (SELECT *, " + " + ".join(src for src, _ in CAUSE_SHARES) + " AS cause_minutes FROM ("
    "SELECT ciudad_origen, count(*) AS flights, "
    + ", ".join(f"CAST(sum({src}) AS DOUBLE) AS {src}" for src, _ in CAUSE_SHARES)
    + f" FROM ({_DISTINCT_FLIGHTS_SQL}) GROUP BY ciudad_origen))"
)

MONTHLY_FROM_FLIGHTS_SQL = (
    "WITH cities AS (SELECT lower(city) AS c, min(airport_code) AS airport FROM airports GROUP BY 1), "
    "f AS (SELECT d.*, cities.airport, NOT desviado AND NOT cancelado AS arrived, "
    "NOT desviado AND NOT cancelado AND retraso_llegada > 15 AS del15 "
    f"FROM ({_DISTINCT_FLIGHTS_SQL}) d LEFT JOIN cities ON lower(d.ciudad_origen) = cities.c) "
    "SELECT year(fecha_vuelo) AS year, month(fecha_vuelo) AS month, airport, aerolinea AS carrier, "
    "count(*) FILTER (WHERE arrived) AS arr_flights, count(*) FILTER (WHERE coalesce(del15, false)) AS arr_del15, "
    "count(*) FILTER (WHERE cancelado) AS arr_cancelled, "
    "count(*) FILTER (WHERE desviado AND NOT cancelado) AS arr_diverted, "
    "CAST(sum(retraso_llegada) FILTER (WHERE del15) AS BIGINT) AS arr_delay, "
    + ", ".join(f"coalesce(CAST(sum({src}) FILTER (WHERE del15) AS DOUBLE), 0.0) AS {dst}" for src, dst in [
        ("retraso_clima", "weather_delay"), ("retraso_nas", "nas_delay"), ("retraso_aerolinea", "carrier_delay"),
        ("retraso_aeronave_tardia", "late_aircraft_delay"), ("retraso_seguridad", "security_delay")])
    + " FROM f GROUP BY ALL"
)

OVERNIGHT_ARRIVAL_FIX_SQL = (
    "SELECT fecha_vuelo, ciudad_origen, aerolinea, salida_programada, "
    "CASE WHEN llegada_programada < salida_programada THEN llegada_programada + INTERVAL 1 DAY "
    "ELSE llegada_programada END AS llegada_programada_fixed, salida_real, "
    "CASE WHEN llegada_real < salida_real THEN llegada_real + INTERVAL 1 DAY ELSE llegada_real END "
    "AS llegada_real_fixed, coalesce(llegada_programada < salida_programada, false) "
    f"OR coalesce(llegada_real < salida_real, false) AS overnight FROM ({FLIGHT_DETAILS_LOAD_SQL})"
)
