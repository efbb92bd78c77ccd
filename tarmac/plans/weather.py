"""Station weather analyses and the flight-weather joins.

Station readings are reduced to the keyed station series (one row per
station and reading time, latest delivery winning) and pooled per airport
through the fixed station list, which is joined map-side after a size check.
Daily weather per airport then feeds the flight enrichment, the correlation
report and the training sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import cleaning as C
from tarmac.functions.sqltext import sql_condition, sql_latest, sql_reading
from tarmac.operators.keyed import latest_by_key, newest_first
from tarmac.operators.sequence import with_previous
from tarmac.plans import feeds
from tarmac.plans.flights import bounded_broadcast
from tarmac.plans.warehouse import FLIGHT_SAMPLES_LOAD_SQL, keyed_rows, samples_table
from tarmac.session import new_location
from tarmac.sources.tables import read_table

# Unit conversions of the daily weather view.
KNOTS_PER_MPH = 0.868976
KM_PER_MILE = 1.609344
MM_PER_INCH = 25.4


def stations_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored station series: one row per (station, reading time)."""
    return keyed_rows(read_table(spark, root, "station_readings"), feeds.STATIONS)


def stations_with_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    """The stored station series plus the present-weather text of each winning line."""
    spec = feeds.STATIONS
    typed = feeds.station_observations(read_table(spark, root, "station_readings"), keep_raw_weather=True)
    typed = typed.where(spec.storable())
    return latest_by_key(typed, spec.key, spec.order).drop(*spec.order)


def station_airports(spark: SparkSession, root: str) -> DataFrame:
    """Station id to the airport it serves, for stations at an airport."""
    st = read_table(spark, root, "weather_stations").where(F.col("airport_code").isNotNull())
    return bounded_broadcast(st.select(F.col("station").alias("_station"), "airport_code"))


def daily_weather_frame(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily weather per airport from stored readings with their raw weather text."""
    r = readings.join(stations, readings["estacion_m"] == stations["_station"], "inner")
    cond = F.col("tipo_condicion_climatica")
    return r.groupBy("airport_code", F.to_date("fecha_medicion").alias("date")).agg(
        ((F.avg("temp_ambiente") - 32) * 5 / 9).alias("temperature_c"),
        (F.avg("velocidad_viento") * KNOTS_PER_MPH).alias("wind_speed_kt"),
        F.mode("direccion_viento", True).cast("double").alias("wind_direction_deg"),
        (F.avg("visibilidad") * KM_PER_MILE).alias("visibility_km"),
        (F.sum("precipitacion") * MM_PER_INCH).alias("precip_mm"),
        F.max(F.coalesce(F.col("raw_weather").contains("TS"), F.lit(False)).cast("int")).alias("storm_flag"),
        C.condition_name(F.mode(F.when(cond != 0, cond), True)).alias("conditions"))


def daily_airport_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature, wind, visibility, precipitation, storm flag and main condition per airport, as a stored table."""
    path = new_location(spark, "daily_airport_weather")
    daily_weather_frame(stations_with_raw_weather(spark, root), station_airports(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def storm_hours_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and month: hours with a thunderstorm report, and hours with any report."""
    raw = read_table(spark, root, "station_readings")
    lines = raw.select(F.trim("STATION").alias("station"), C.parse_station_time("DATE").alias("t"),
                       F.coalesce(F.col("HourlyPresentWeatherType").contains("TS"), F.lit(False)).alias("storm"))
    lines = lines.where(F.col("station").isNotNull() & F.col("t").isNotNull())
    st = station_airports(spark, root)
    j = lines.join(st, lines["station"] == st["_station"], "inner")
    hours = j.groupBy("airport_code", F.date_trunc("hour", "t").alias("hour")).agg(F.max("storm").alias("storm"))
    return hours.groupBy("airport_code", F.trunc(F.col("hour").cast("date"), "month").alias("month")).agg(
        F.count_if("storm").alias("storm_hours"), F.count(F.lit(1)).alias("reported_hours"))


def station_coverage_gaps(spark: SparkSession, root: str, hours: float = 6.0) -> DataFrame:
    """Every gap of more than ``hours`` between consecutive stored readings of a station."""
    s = stations_table(spark, root).select("estacion_m", "fecha_medicion")
    p = with_previous(s, ["estacion_m"], "fecha_medicion", [])
    gap_h = (F.unix_timestamp("fecha_medicion") - F.unix_timestamp(F.col("_prev.fecha_medicion"))) / 3600.0
    return p.where(F.col("_prev").isNotNull()).select(
        "estacion_m", F.col("_prev.fecha_medicion").alias("gap_start"), F.col("fecha_medicion").alias("gap_end"),
        gap_h.cast("double").alias("gap_hours")).where(F.col("gap_hours") > hours)


def weather_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings per station, month and weather code, with the code's share of the month."""
    s = stations_table(spark, root)
    g = s.groupBy("estacion_m", F.trunc(F.col("fecha_medicion").cast("date"), "month").alias("month"),
                  "tipo_condicion_climatica").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("estacion_m", "month"))
    return g.select("*", C.safe_ratio(F.col("readings"), total).alias("share"))


def newest_station_readings(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Each station's ``n`` newest stored readings, rank 1 the newest."""
    s = stations_table(spark, root)
    ranked = newest_first(s, ["estacion_m"], "fecha_medicion", n)
    return ranked.select("estacion_m", F.col("rank").cast("int").alias("rank"), "fecha_medicion", "temp_ambiente",
                         "precipitacion", "tipo_condicion_climatica", "visibilidad", "velocidad_viento")


# --- flights with weather ------------------------------------------------------------

WEATHER_FEATURES = ["temperature_c", "wind_speed_kt", "visibility_km", "precip_mm", "storm_flag"]


def enrich_flights(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Sampled flights with the origin airport's weather on the flight date (NULLs when none)."""
    w = daily.select(F.col("airport_code").alias("_w_airport"), F.col("date").alias("_w_date"),
                     *WEATHER_FEATURES, "conditions")
    j = samples.join(w, (samples["codigo_aeropuerto_origen"] == w["_w_airport"])
                     & (samples["fecha_vuelo"] == w["_w_date"]), "left")
    return j.select("id_vuelo", "fecha_vuelo", "codigo_aeropuerto_origen", "aerolinea", "retraso_llegada",
                    "causa_retraso", *WEATHER_FEATURES, "conditions")


def flight_weather_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each sampled flight with its origin airport's daily weather on the flight date."""
    return enrich_flights(samples_table(spark, root), bounded_broadcast(daily_airport_weather(spark, root)))


def delay_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of arrival delay with each daily weather variable at the origin."""
    e = flight_weather_enrichment(spark, root).where(F.col("retraso_llegada").isNotNull())
    matched = e.where(F.col("conditions").isNotNull())
    delay = F.col("retraso_llegada")
    aggs = []
    for v in WEATHER_FEATURES:
        aggs += [F.count_if(F.col(v).isNotNull()).alias(f"{v}__pairs"), C.pearson(delay, F.col(v)).alias(f"{v}__corr")]
    aggs.append(F.avg(F.when(F.col("storm_flag") == 1, delay)).alias("_storm_mean"))
    one = matched.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"{v}__pairs").alias("pairs"),
                              F.col(f"{v}__corr").alias("correlation"),
                              (F.col("_storm_mean") if v == "storm_flag" else F.lit(None).cast("double"))
                              .alias("mean_delay_storm")) for v in WEATHER_FEATURES])
    return one.select(F.explode(rows).alias("r")).select("r.*")


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

_STATION_TYPED_SQL = (
    "SELECT batch_id, line_no, trim(STATION) AS estacion_m, "
    "CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(replace(DATE, 'T', ' ') AS TIMESTAMP) END AS fecha_medicion, "
    "trim(NAME) AS nombre_estacion_m, "
    + ", ".join(
        {"tipo_condicion_climatica": f"{sql_condition('HourlyPresentWeatherType')} AS tipo_condicion_climatica",
         "cambio_presion_atmosferica": "trim(HourlyPressureChange) AS cambio_presion_atmosferica",
         "condiciones_cielo": "trim(HourlySkyConditions) AS condiciones_cielo"}.get(
            dst, f"{sql_reading(dict((d, s) for s, d in feeds.STATION_READINGS).get(dst, dst))} AS {dst}")
        for dst in feeds.STATIONS.columns[3:])
    + ", HourlyPresentWeatherType AS raw_weather FROM station_readings"
)

_STATIONS_STORED_SQL = sql_latest(
    f"SELECT * FROM ({_STATION_TYPED_SQL}) WHERE estacion_m IS NOT NULL AND fecha_medicion IS NOT NULL",
    "estacion_m, fecha_medicion", [c for c in feeds.STATIONS.columns if c not in feeds.STATIONS.key] + ["raw_weather"])

STATION_WEATHER_LOAD_SQL = f"SELECT {', '.join(feeds.STATIONS.columns)} FROM ({_STATIONS_STORED_SQL})"

WEATHER_CODE_FREQUENCY_SQL = (
    "SELECT estacion_m, month, tipo_condicion_climatica, count(*) AS readings, "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY estacion_m, month) AS share "
    "FROM (SELECT estacion_m, CAST(date_trunc('month', fecha_medicion) AS DATE) AS month, tipo_condicion_climatica "
    f"FROM ({STATION_WEATHER_LOAD_SQL})) GROUP BY estacion_m, month, tipo_condicion_climatica"
)

STATION_COVERAGE_GAPS_SQL = (
    "SELECT estacion_m, gap_start, gap_end, gap_hours FROM (SELECT estacion_m, "
    "lag(fecha_medicion) OVER (PARTITION BY estacion_m ORDER BY fecha_medicion) AS gap_start, "
    "fecha_medicion AS gap_end, (epoch(fecha_medicion) - epoch(lag(fecha_medicion) OVER "
    "(PARTITION BY estacion_m ORDER BY fecha_medicion))) / 3600.0 AS gap_hours "
    f"FROM ({STATION_WEATHER_LOAD_SQL})) WHERE gap_hours > 6"
)

NEWEST_STATION_READINGS_SQL = (
    "SELECT estacion_m, rank, fecha_medicion, temp_ambiente, precipitacion, tipo_condicion_climatica, "
    "visibilidad, velocidad_viento FROM (SELECT *, CAST(row_number() OVER (PARTITION BY estacion_m "
    f"ORDER BY fecha_medicion DESC) AS INTEGER) AS rank FROM ({STATION_WEATHER_LOAD_SQL})) WHERE rank <= 24"
)

STORM_HOURS_BY_AIRPORT_SQL = (
    "WITH lines AS (SELECT trim(STATION) AS station, CASE WHEN regexp_full_match(DATE, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(DATE, 'T', ' ') AS TIMESTAMP) "
    "END AS t, coalesce(contains(HourlyPresentWeatherType, 'TS'), false) AS storm FROM station_readings), "
    "hours AS (SELECT s.airport_code, date_trunc('hour', l.t) AS hour, bool_or(l.storm) AS storm FROM lines l "
    "JOIN weather_stations s ON l.station = s.station WHERE s.airport_code IS NOT NULL AND l.t IS NOT NULL "
    "GROUP BY ALL) SELECT airport_code, CAST(date_trunc('month', hour) AS DATE) AS month, "
    "count(*) FILTER (WHERE storm) AS storm_hours, count(*) AS reported_hours FROM hours GROUP BY ALL"
)

DAILY_AIRPORT_WEATHER_SQL = (
    "WITH r AS (SELECT s.airport_code, CAST(x.fecha_medicion AS DATE) AS date, x.* EXCLUDE (estacion_m) "
    f"FROM ({_STATIONS_STORED_SQL}) x JOIN weather_stations s ON x.estacion_m = s.station "
    "WHERE s.airport_code IS NOT NULL), "
    "dir AS (SELECT airport_code, date, direccion_viento, count(*) AS n FROM r WHERE direccion_viento IS NOT NULL "
    "GROUP BY ALL), dir_best AS (SELECT airport_code, date, min(direccion_viento) FILTER (WHERE n = mx) AS d "
    "FROM (SELECT *, max(n) OVER (PARTITION BY airport_code, date) AS mx FROM dir) GROUP BY ALL), "
    "cond AS (SELECT airport_code, date, tipo_condicion_climatica AS c, count(*) AS n FROM r "
    "WHERE tipo_condicion_climatica <> 0 GROUP BY ALL), cond_best AS (SELECT airport_code, date, "
    "min(c) FILTER (WHERE n = mx) AS c FROM (SELECT *, max(n) OVER (PARTITION BY airport_code, date) AS mx "
    "FROM cond) GROUP BY ALL), "
    "agg AS (SELECT airport_code, date, (avg(temp_ambiente) - 32) * 5 / 9 AS temperature_c, "
    f"avg(velocidad_viento) * {KNOTS_PER_MPH} AS wind_speed_kt, avg(visibilidad) * {KM_PER_MILE} AS visibility_km, "
    f"sum(precipitacion) * {MM_PER_INCH} AS precip_mm, "
    "max(CAST(coalesce(contains(raw_weather, 'TS'), false) AS INTEGER)) AS storm_flag FROM r GROUP BY ALL) "
    "SELECT a.airport_code, a.date, a.temperature_c, a.wind_speed_kt, CAST(d.d AS DOUBLE) AS wind_direction_deg, "
    "a.visibility_km, a.precip_mm, a.storm_flag, CASE c.c WHEN 1 THEN 'rain' WHEN 2 THEN 'snow' WHEN 3 THEN 'fog' "
    "WHEN 4 THEN 'mist' WHEN 5 THEN 'thunderstorm' ELSE 'clear' END AS conditions FROM agg a "
    "LEFT JOIN dir_best d USING (airport_code, date) LEFT JOIN cond_best c USING (airport_code, date)"
)

FLIGHT_WEATHER_ENRICHMENT_SQL = (
    "SELECT s.id_vuelo, s.fecha_vuelo, s.codigo_aeropuerto_origen, s.aerolinea, s.retraso_llegada, s.causa_retraso, "
    "w.temperature_c, w.wind_speed_kt, w.visibility_km, w.precip_mm, w.storm_flag, w.conditions "
    f"FROM ({FLIGHT_SAMPLES_LOAD_SQL}) s LEFT JOIN ({DAILY_AIRPORT_WEATHER_SQL}) w "
    "ON s.codigo_aeropuerto_origen = w.airport_code AND s.fecha_vuelo = w.date"
)


def station_airport_distance_check(spark: SparkSession, root: str, tolerance_km: float = 1.0) -> DataFrame:
    """Stations whose latest stored coordinates lie farther from their airport than the station list says.

    One row per station that serves an airport and has a stored reading with
    coordinates: the listed distance, the distance from the latest such
    reading's coordinates to the airport, the number of readings with
    coordinates, and ``flagged`` when the stored distance exceeds the listed
    one by more than ``tolerance_km``. Station and airport lists are joined
    map-side after a size check.
    """
    from tarmac.functions.geo import haversine_km

    s = stations_table(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = s.groupBy("estacion_m").agg(F.max(F.struct("fecha_medicion", "lat", "lon")).alias("_w"),
                                         F.count(F.lit(1)).alias("readings"))
    listed = bounded_broadcast(read_table(spark, root, "weather_stations").where(F.col("airport_code").isNotNull())
                               .select(F.col("station").alias("_station"), "airport_code",
                                       F.col("distance_km").alias("listed_km")))
    airports = bounded_broadcast(read_table(spark, root, "airports").select(
        F.col("airport_code").alias("_airport"), F.col("latitude").alias("_a_lat"), F.col("longitude").alias("_a_lon")))
    j = latest.join(listed, latest["estacion_m"] == listed["_station"]).join(
        airports, F.col("airport_code") == airports["_airport"])
    stored = haversine_km(F.col("_w.lat").cast("double"), F.col("_w.lon").cast("double"), F.col("_a_lat"),
                          F.col("_a_lon"))
    return j.select(F.col("estacion_m").alias("station"), "airport_code", "listed_km",
                    stored.alias("stored_km"), "readings",
                    F.coalesce(stored > F.col("listed_km") + F.lit(tolerance_km), F.lit(False)).alias("flagged"))


DELAY_WEATHER_CORRELATION_SQL = (
    "WITH m AS (SELECT * FROM (" + FLIGHT_WEATHER_ENRICHMENT_SQL + ") "
    "WHERE retraso_llegada IS NOT NULL AND conditions IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, count({v}) AS pairs, CASE WHEN count({v}) >= 2 AND "
        f"stddev_samp(CASE WHEN {v} IS NOT NULL THEN retraso_llegada END) > 0 AND stddev_samp({v}) > 0 "
        f"THEN covar_samp(retraso_llegada, {v}) / (stddev_samp(CASE WHEN {v} IS NOT NULL THEN retraso_llegada END) "
        f"* stddev_samp({v})) END AS correlation, "
        + ("avg(retraso_llegada) FILTER (WHERE storm_flag = 1)" if v == "storm_flag" else "CAST(NULL AS DOUBLE)")
        + " AS mean_delay_storm FROM m"
        for v in WEATHER_FEATURES)
)
