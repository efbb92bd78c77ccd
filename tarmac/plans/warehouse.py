"""Warehouse tables built from the monthly file and the sampled flights.

All start from the keyed tables (latest delivery per key), computed here
directly from the feeds with the same rules as the loads. Rates are
fractions, ``*_pct`` columns are 0-100, and every division gives NULL on a
zero or NULL divisor. Dimension names are resolved inside the same
aggregation as the performance tables (greatest month, then greatest name),
so no join back to a dimension is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.cleaning import safe_ratio
from tarmac.functions.sqltext import sql_date, sql_double, sql_float, sql_int, sql_latest, sql_local_datetime, sql_ratio
from tarmac.operators.keyed import latest_by_key
from tarmac.plans import feeds
from tarmac.plans.feeds import FeedSpec
from tarmac.session import new_location
from tarmac.sources.tables import read_table


def keyed_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The stored rows a load of ``raw`` would give, without writing them."""
    typed = spec.typer(raw).where(spec.storable()).select(*spec.columns, *spec.order)
    return latest_by_key(typed, spec.key, spec.order).select(*spec.columns)


def monthly_table(spark: SparkSession, root: str) -> DataFrame:
    return keyed_rows(read_table(spark, root, "monthly_delay_stats"), feeds.MONTHLY)


def samples_table(spark: SparkSession, root: str) -> DataFrame:
    return keyed_rows(read_table(spark, root, "flight_samples"), feeds.SAMPLES)


# --- monthly fact and what derives from it ---------------------------------------

def _d(c: str) -> F.Column:
    return F.col(c).cast("double")


def fact_flight_delays_frame(monthly: DataFrame) -> DataFrame:
    """Monthly airport-and-carrier fact: counts and minutes as doubles, rates and cause shares."""
    base = monthly.select(
        F.col("codigo_aeropuerto").alias("airport"), F.col("codigo_aerolinea").alias("carrier"),
        F.year("fecha").alias("year"), F.month("fecha").alias("month"), F.quarter("fecha").alias("quarter"),
        F.col("aeropuerto").alias("airport_name"), F.col("aerolinea").alias("carrier_name"),
        _d("vuelos_llegados").alias("total_flights"), _d("vuelos_retraso_15min").alias("delayed_flights"),
        _d("vuelos_cancelados").alias("cancelled_flights"), _d("vuelos_desviados").alias("diverted_flights"),
        _d("total_retrasos").alias("total_delay_minutes"), _d("retrasos_aerolinea").alias("carrier_delay"),
        _d("retrasos_clima").alias("weather_delay"), _d("retrasos_nas").alias("nas_delay"),
        _d("retrasos_seguridad").alias("security_delay"), _d("retrasos_aeronave_tardia").alias("late_aircraft_delay"),
    )
    return base.select(
        "*",
        safe_ratio("delayed_flights", "total_flights").alias("delay_rate"),
        safe_ratio("cancelled_flights", "total_flights").alias("cancellation_rate"),
        safe_ratio("total_delay_minutes", "total_flights").alias("avg_delay_per_flight"),
        (F.lit(100.0) * safe_ratio("weather_delay", "total_delay_minutes")).alias("weather_delay_pct"),
        (F.lit(100.0) * safe_ratio("carrier_delay", "total_delay_minutes")).alias("carrier_delay_pct"),
    )


def _latest_name(name: str, year: str = "year", month: str = "month"):
    """The name of the latest month naming the code; ties go to the greatest name."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct(F.col(year), F.col(month), F.col(name).alias("n")))
                 ).getField("n")


def dim_airports_frame(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("airport").alias("airport_code")).agg(
        _latest_name("airport_name").alias("airport_name"))


def dim_airlines_frame(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("carrier").alias("carrier_code")).agg(
        _latest_name("carrier_name").alias("carrier_name"))


def _sums(*pairs: tuple[str, str]) -> list:
    return [F.sum(src).alias(dst) for src, dst in pairs]


def airport_performance_frame(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("airport").agg(
        _latest_name("airport_name").alias("airport_name"),
        *_sums(("total_flights", "total_flights"), ("delayed_flights", "total_delayed_flights"),
               ("cancelled_flights", "total_cancelled"), ("total_delay_minutes", "total_delay_minutes"),
               ("weather_delay", "total_weather_delay"), ("carrier_delay", "total_carrier_delay")))
    return g.select("*",
                    safe_ratio("total_delayed_flights", "total_flights").alias("avg_delay_rate"),
                    safe_ratio("total_delay_minutes", "total_flights").alias("avg_delay_per_flight"),
                    (F.lit(100.0) * safe_ratio("total_weather_delay", "total_delay_minutes")).alias("weather_impact_score"))


def airline_performance_frame(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("carrier").agg(
        _latest_name("carrier_name").alias("carrier_name"),
        *_sums(("total_flights", "total_flights"), ("delayed_flights", "total_delayed_flights"),
               ("cancelled_flights", "total_cancelled"), ("total_delay_minutes", "total_delay_minutes")),
        *_sums(("weather_delay", "total_weather_delay"), ("carrier_delay", "total_carrier_delay")))
    rate = safe_ratio("total_delayed_flights", "total_flights")
    on_time = F.lit(1.0) - rate
    return g.select(
        "carrier", "carrier_name", "total_flights", "total_delayed_flights", "total_cancelled",
        "total_delay_minutes", rate.alias("avg_delay_rate"),
        safe_ratio("total_delay_minutes", "total_flights").alias("avg_delay_per_flight"),
        "total_weather_delay", "total_carrier_delay", on_time.alias("on_time_rate"),
        (F.lit(100.0) * on_time * (F.lit(1.0) - safe_ratio("total_cancelled", "total_flights"))).alias("reliability_score"))


def monthly_trends_frame(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("year", "month").agg(
        *_sums(("total_flights", "total_flights"), ("delayed_flights", "total_delayed_flights"),
               ("total_delay_minutes", "total_delay_minutes"), ("weather_delay", "weather_delay_minutes"),
               ("carrier_delay", "carrier_delay_minutes"), ("nas_delay", "nas_delay_minutes"),
               ("late_aircraft_delay", "late_aircraft_delay_minutes")))
    return g.select("*", safe_ratio("total_delayed_flights", "total_flights").alias("avg_delay_rate"),
                    F.make_date("year", "month", F.lit(1)).alias("date"))


# Delay causes of the fact table, in report order.
DELAY_CAUSES = [("CARRIER", "carrier_delay"), ("WEATHER", "weather_delay"), ("NAS", "nas_delay"),
                ("SECURITY", "security_delay"), ("LATE_AIRCRAFT", "late_aircraft_delay")]


def delay_causes_frame(fact: DataFrame) -> DataFrame:
    """Five rows: total minutes per cause and its share of the five causes' sum."""
    totals = fact.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in DELAY_CAUSES])
    all_minutes = None
    for name, _ in DELAY_CAUSES:
        all_minutes = F.col(name) if all_minutes is None else all_minutes + F.col(name)
    long = totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("delay_cause"), F.col(name).alias("total_minutes"),
                 (F.lit(100.0) * safe_ratio(F.col(name), all_minutes)).alias("percentage"))
        for name, _ in DELAY_CAUSES])).alias("c"))
    return long.select("c.*")


# --- sampled flights ------------------------------------------------------------

def route_analysis_frame(samples: DataFrame) -> DataFrame:
    s = samples.where(F.col("codigo_aeropuerto_origen").isNotNull() & F.col("codigo_aeropuerto_destino").isNotNull()
                      & F.col("aerolinea").isNotNull())
    late = F.col("retraso_llegada") > 15
    g = s.groupBy(F.col("codigo_aeropuerto_origen").alias("origin_airport"),
                  F.col("codigo_aeropuerto_destino").alias("dest_airport"),
                  F.col("aerolinea").alias("airline")).agg(
        F.count(F.lit(1)).cast("int").alias("total_flights"),
        F.count_if(late).cast("int").alias("delayed_flights"),
        F.avg("retraso_llegada").alias("avg_delay_minutes"),
        F.count_if(F.col("causa_retraso") == "WEATHER").cast("int").alias("weather_delays"),
        F.count_if(F.col("causa_retraso") == "CARRIER").cast("int").alias("carrier_delays"))
    return g.select("*", safe_ratio("delayed_flights", "total_flights").alias("delay_rate"))


def severity(delay) -> F.Column:
    """Arrival delay to 'ON_TIME' (up to 15), 'MODERATE' (up to 60) or 'SEVERE'; NULL stays NULL."""
    return (F.when(delay <= 15, F.lit("ON_TIME")).when(delay <= 60, F.lit("MODERATE"))
             .when(delay > 60, F.lit("SEVERE")))


def fact_flight_samples_frame(samples: DataFrame) -> DataFrame:
    arr = F.col("retraso_llegada")
    return samples.where(F.col("fecha_vuelo").isNotNull()).select(
        F.col("id_vuelo").alias("flight_id"), F.col("fecha_vuelo").alias("flight_date"),
        F.col("codigo_aeropuerto_origen").alias("origin_airport"),
        F.col("codigo_aeropuerto_destino").alias("dest_airport"), F.col("aerolinea").alias("airline"),
        F.col("retraso_salida").cast("double").alias("departure_delay_min"),
        arr.cast("double").alias("arrival_delay_min"),
        F.when(arr.isNotNull(), (arr > 15).cast("int")).alias("is_delayed"),
        severity(arr).alias("delay_severity"))


# --- registered jobs --------------------------------------------------------------

def _fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_flight_delays_frame(monthly_table(spark, root))


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back."""
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fact_flight_delays(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fact keyed by airport, carrier, year and month, written as a table."""
    return _written(_fact(spark, root), spark, "fact_flight_delays")


def dim_airports(spark: SparkSession, root: str) -> DataFrame:
    return _written(dim_airports_frame(_fact(spark, root)), spark, "dim_airports")


def dim_airlines(spark: SparkSession, root: str) -> DataFrame:
    return _written(dim_airlines_frame(_fact(spark, root)), spark, "dim_airlines")


def airport_performance(spark: SparkSession, root: str) -> DataFrame:
    return airport_performance_frame(_fact(spark, root))


def airline_performance(spark: SparkSession, root: str) -> DataFrame:
    return airline_performance_frame(_fact(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trends_frame(_fact(spark, root))


def delay_causes(spark: SparkSession, root: str) -> DataFrame:
    return delay_causes_frame(_fact(spark, root))


def route_analysis(spark: SparkSession, root: str) -> DataFrame:
    return route_analysis_frame(samples_table(spark, root))


def fact_flight_samples(spark: SparkSession, root: str) -> DataFrame:
    return fact_flight_samples_frame(samples_table(spark, root))


def severity_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Sampled flights per airline and severity class, with the class's share of the airline."""
    g = fact_flight_samples_frame(samples_table(spark, root)).groupBy("airline", "delay_severity").agg(
        F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy("airline"))
    return g.select("*", safe_ratio(F.col("flights"), total).alias("share"))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the nine warehouse tables; report each table's row count.

    Each feed is scanned once: the monthly fact and the keyed sample table are
    written first and every other table is derived from those written tables.
    """
    fact = _written(_fact(spark, root), spark, "fact_flight_delays")
    samples = _written(samples_table(spark, root), spark, "samples_table")
    tables = {
        "fact_flight_delays": fact,
        "dim_airports": dim_airports_frame(fact),
        "dim_airlines": dim_airlines_frame(fact),
        "airport_performance": airport_performance_frame(fact),
        "airline_performance": airline_performance_frame(fact),
        "monthly_trends": monthly_trends_frame(fact),
        "delay_causes": delay_causes_frame(fact),
        "route_analysis": route_analysis_frame(samples),
        "fact_flight_samples": fact_flight_samples_frame(samples),
    }
    counts = []
    for name, df in tables.items():
        written = df if name == "fact_flight_delays" else _written(df, spark, name)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- further monthly analyses -------------------------------------------------------

def airport_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name an airport code carried, its first and last month, and whether it is current."""
    m = monthly_table(spark, root).where(F.col("aeropuerto").isNotNull())
    g = m.groupBy("codigo_aeropuerto", "aeropuerto").agg(
        F.min("fecha").alias("first_month"), F.max("fecha").alias("last_month"),
        F.count_distinct("fecha").alias("months"))
    current = F.max(F.struct("last_month", "aeropuerto")).over(Window.partitionBy("codigo_aeropuerto"))
    return g.select("*", (current.getField("aeropuerto") == F.col("aeropuerto")).alias("is_current"))


def carrier_month_rank(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked within each month by on-time arrival share (ties share a rank)."""
    g = monthly_table(spark, root).groupBy("fecha", "codigo_aerolinea").agg(
        F.sum("vuelos_llegados").alias("flights"), F.sum("vuelos_retraso_15min").alias("delayed"))
    share = F.lit(1.0) - safe_ratio("delayed", "flights")
    g = g.select("*", share.alias("on_time_share"))
    rank = F.rank().over(Window.partitionBy("fecha").orderBy(F.col("on_time_share").desc_nulls_last()))
    return g.select("*", F.when(F.col("on_time_share").isNotNull(), rank).cast("int").alias("rank"))


def monthly_delay_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's monthly delayed share against the same month a year before."""
    g = _fact(spark, root).groupBy("airport", "year", "month").agg(
        F.sum("total_flights").alias("flights"), F.sum("delayed_flights").alias("delayed"))
    g = g.select("airport", "year", "month", safe_ratio("delayed", "flights").alias("share"))
    w = Window.partitionBy("airport", "month").orderBy("year")
    prev_year, prev_share = F.lag("year").over(w), F.lag("share").over(w)
    t = g.select("*", prev_year.alias("_py"), prev_share.alias("prev_share"))
    return t.where(F.col("_py") == F.col("year") - 1).select(
        "airport", "year", "month", "share", "prev_share", (F.col("share") - F.col("prev_share")).alias("change"))


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

_MONTHLY_TYPED_SQL = (
    "SELECT batch_id, line_no, CASE WHEN year BETWEEN 1 AND 9999 AND (month IS NULL OR month BETWEEN 1 AND 12) "
    "THEN make_date(year, coalesce(month, 1), 1) END AS fecha, airport AS codigo_aeropuerto, "
    "carrier AS codigo_aerolinea, airport_name AS aeropuerto, carrier_name AS aerolinea, "
    + ", ".join(f"{sql_int(src)} AS {dst}" for src, dst in feeds.MONTHLY_COUNTS) + ", "
    + ", ".join(f"{sql_float(src)} AS {dst}" for src, dst in feeds.MONTHLY_MINUTES) + ", "
    f"CAST({sql_double('pct_arr_del15')} * 100 AS FLOAT) AS pct_vuelos_retraso_15min FROM monthly_delay_stats"
)

MONTHLY_DELAYS_LOAD_SQL = (
    "SELECT * EXCLUDE (batch_id, line_no) FROM (" + sql_latest(
        f"SELECT * FROM ({_MONTHLY_TYPED_SQL}) WHERE fecha IS NOT NULL AND codigo_aeropuerto IS NOT NULL "
        "AND codigo_aerolinea IS NOT NULL", "fecha, codigo_aeropuerto, codigo_aerolinea",
        [c for c in feeds.MONTHLY.columns if c not in feeds.MONTHLY.key]) + ")"
)

_SAMPLES_TYPED_SQL = (
    "SELECT batch_id, line_no, flight_id AS id_vuelo, origin_airport AS codigo_aeropuerto_origen, "
    "dest_airport AS codigo_aeropuerto_destino, airline AS aerolinea, "
    f"{sql_date('flight_date')} AS fecha_vuelo, "
    f"{sql_local_datetime('scheduled_departure')} AS salida_programada, "
    f"{sql_local_datetime('actual_departure')} AS salida_real, "
    f"{sql_local_datetime('scheduled_arrival')} AS llegada_programada, "
    f"{sql_local_datetime('actual_arrival')} AS llegada_real, "
    f"{sql_int('departure_delay_min')} AS retraso_salida, {sql_int('arrival_delay_min')} AS retraso_llegada, "
    "delay_cause AS causa_retraso FROM flight_samples"
)

FLIGHT_SAMPLES_LOAD_SQL = (
    "SELECT * EXCLUDE (batch_id, line_no) FROM (" + sql_latest(
        f"SELECT * FROM ({_SAMPLES_TYPED_SQL}) WHERE id_vuelo IS NOT NULL", "id_vuelo",
        [c for c in feeds.SAMPLES.columns if c not in feeds.SAMPLES.key]) + ")"
)

FACT_FLIGHT_DELAYS_SQL = (
    "SELECT codigo_aeropuerto AS airport, codigo_aerolinea AS carrier, year(fecha) AS year, "
    "month(fecha) AS month, quarter(fecha) AS quarter, aeropuerto AS airport_name, aerolinea AS carrier_name, "
    "CAST(vuelos_llegados AS DOUBLE) AS total_flights, CAST(vuelos_retraso_15min AS DOUBLE) AS delayed_flights, "
    "CAST(vuelos_cancelados AS DOUBLE) AS cancelled_flights, CAST(vuelos_desviados AS DOUBLE) AS diverted_flights, "
    "CAST(total_retrasos AS DOUBLE) AS total_delay_minutes, CAST(retrasos_aerolinea AS DOUBLE) AS carrier_delay, "
    "CAST(retrasos_clima AS DOUBLE) AS weather_delay, CAST(retrasos_nas AS DOUBLE) AS nas_delay, "
    "CAST(retrasos_seguridad AS DOUBLE) AS security_delay, "
    "CAST(retrasos_aeronave_tardia AS DOUBLE) AS late_aircraft_delay, "
    f"{sql_ratio('vuelos_retraso_15min', 'vuelos_llegados')} AS delay_rate, "
    f"{sql_ratio('vuelos_cancelados', 'vuelos_llegados')} AS cancellation_rate, "
    f"{sql_ratio('total_retrasos', 'vuelos_llegados')} AS avg_delay_per_flight, "
    f"100.0 * {sql_ratio('retrasos_clima', 'total_retrasos')} AS weather_delay_pct, "
    f"100.0 * {sql_ratio('retrasos_aerolinea', 'total_retrasos')} AS carrier_delay_pct "
    f"FROM ({MONTHLY_DELAYS_LOAD_SQL})"
)

DIM_AIRPORTS_SQL = (
    "SELECT airport AS airport_code, max({'y': year, 'm': month, 'n': airport_name}) "
    "FILTER (WHERE airport_name IS NOT NULL).n AS airport_name "
    f"FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY airport"
)

DIM_AIRLINES_SQL = (
    "SELECT carrier AS carrier_code, max({'y': year, 'm': month, 'n': carrier_name}) "
    "FILTER (WHERE carrier_name IS NOT NULL).n AS carrier_name "
    f"FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY carrier"
)

MONTHLY_TRENDS_SQL = (
    "SELECT year, month, sum(total_flights) AS total_flights, sum(delayed_flights) AS total_delayed_flights, "
    "sum(total_delay_minutes) AS total_delay_minutes, sum(weather_delay) AS weather_delay_minutes, "
    "sum(carrier_delay) AS carrier_delay_minutes, sum(nas_delay) AS nas_delay_minutes, "
    "sum(late_aircraft_delay) AS late_aircraft_delay_minutes, "
    f"{sql_ratio('sum(delayed_flights)', 'sum(total_flights)')} AS avg_delay_rate, "
    f"make_date(year, month, 1) AS date FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY year, month"
)

ROUTE_ANALYSIS_SQL = (
    "SELECT codigo_aeropuerto_origen AS origin_airport, codigo_aeropuerto_destino AS dest_airport, "
    "aerolinea AS airline, CAST(count(*) AS INTEGER) AS total_flights, "
    "CAST(count(*) FILTER (WHERE retraso_llegada > 15) AS INTEGER) AS delayed_flights, "
    "avg(retraso_llegada) AS avg_delay_minutes, "
    "CAST(count(*) FILTER (WHERE causa_retraso = 'WEATHER') AS INTEGER) AS weather_delays, "
    "CAST(count(*) FILTER (WHERE causa_retraso = 'CARRIER') AS INTEGER) AS carrier_delays, "
    "CAST(count(*) FILTER (WHERE retraso_llegada > 15) AS DOUBLE) / count(*) AS delay_rate "
    f"FROM ({FLIGHT_SAMPLES_LOAD_SQL}) WHERE codigo_aeropuerto_origen IS NOT NULL "
    "AND codigo_aeropuerto_destino IS NOT NULL AND aerolinea IS NOT NULL GROUP BY ALL"
)

FACT_FLIGHT_SAMPLES_SQL = (
    "SELECT id_vuelo AS flight_id, fecha_vuelo AS flight_date, codigo_aeropuerto_origen AS origin_airport, "
    "codigo_aeropuerto_destino AS dest_airport, aerolinea AS airline, "
    "CAST(retraso_salida AS DOUBLE) AS departure_delay_min, CAST(retraso_llegada AS DOUBLE) AS arrival_delay_min, "
    "CAST(retraso_llegada > 15 AS INTEGER) AS is_delayed, "
    "CASE WHEN retraso_llegada <= 15 THEN 'ON_TIME' WHEN retraso_llegada <= 60 THEN 'MODERATE' "
    "WHEN retraso_llegada > 60 THEN 'SEVERE' END AS delay_severity "
    f"FROM ({FLIGHT_SAMPLES_LOAD_SQL}) WHERE fecha_vuelo IS NOT NULL"
)

_AIRPORT_NAME = "max({'y': year, 'm': month, 'n': airport_name}) FILTER (WHERE airport_name IS NOT NULL).n"
_CARRIER_NAME = "max({'y': year, 'm': month, 'n': carrier_name}) FILTER (WHERE carrier_name IS NOT NULL).n"

AIRPORT_PERFORMANCE_SQL = (
    f"SELECT airport, airport_name, total_flights, total_delayed_flights, total_cancelled, total_delay_minutes, "
    "total_weather_delay, total_carrier_delay, "
    f"{sql_ratio('total_delayed_flights', 'total_flights')} AS avg_delay_rate, "
    f"{sql_ratio('total_delay_minutes', 'total_flights')} AS avg_delay_per_flight, "
    f"100.0 * {sql_ratio('total_weather_delay', 'total_delay_minutes')} AS weather_impact_score FROM ("
    f"SELECT airport, {_AIRPORT_NAME} AS airport_name, sum(total_flights) AS total_flights, "
    "sum(delayed_flights) AS total_delayed_flights, sum(cancelled_flights) AS total_cancelled, "
    "sum(total_delay_minutes) AS total_delay_minutes, sum(weather_delay) AS total_weather_delay, "
    f"sum(carrier_delay) AS total_carrier_delay FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY airport)"
)

AIRLINE_PERFORMANCE_SQL = (
    "SELECT carrier, carrier_name, total_flights, total_delayed_flights, total_cancelled, total_delay_minutes, "
    f"{sql_ratio('total_delayed_flights', 'total_flights')} AS avg_delay_rate, "
    f"{sql_ratio('total_delay_minutes', 'total_flights')} AS avg_delay_per_flight, "
    "total_weather_delay, total_carrier_delay, "
    f"1.0 - {sql_ratio('total_delayed_flights', 'total_flights')} AS on_time_rate, "
    f"100.0 * (1.0 - {sql_ratio('total_delayed_flights', 'total_flights')}) "
    f"* (1.0 - {sql_ratio('total_cancelled', 'total_flights')}) AS reliability_score FROM ("
    f"SELECT carrier, {_CARRIER_NAME} AS carrier_name, sum(total_flights) AS total_flights, "
    "sum(delayed_flights) AS total_delayed_flights, sum(cancelled_flights) AS total_cancelled, "
    "sum(total_delay_minutes) AS total_delay_minutes, sum(weather_delay) AS total_weather_delay, "
    f"sum(carrier_delay) AS total_carrier_delay FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY carrier)"
)

DELAY_CAUSES_SQL = (
    "WITH t AS (SELECT coalesce(sum(carrier_delay), 0.0) AS c, coalesce(sum(weather_delay), 0.0) AS w, "
    "coalesce(sum(nas_delay), 0.0) AS n, coalesce(sum(security_delay), 0.0) AS s, "
    f"coalesce(sum(late_aircraft_delay), 0.0) AS l FROM ({FACT_FLIGHT_DELAYS_SQL})) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS delay_cause, {col} AS total_minutes, 100.0 * {sql_ratio(col, 'c + w + n + s + l')} "
        "AS percentage FROM t"
        for name, col in [("CARRIER", "c"), ("WEATHER", "w"), ("NAS", "n"), ("SECURITY", "s"), ("LATE_AIRCRAFT", "l")])
)

SEVERITY_BY_AIRLINE_SQL = (
    "SELECT airline, delay_severity, count(*) AS flights, "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY airline) AS share "
    f"FROM ({FACT_FLIGHT_SAMPLES_SQL}) GROUP BY airline, delay_severity"
)

CARRIER_MONTH_RANK_SQL = (
    "SELECT fecha, codigo_aerolinea, flights, delayed, on_time_share, CAST(CASE WHEN on_time_share IS NOT NULL "
    "THEN rank() OVER (PARTITION BY fecha ORDER BY on_time_share DESC NULLS LAST) END AS INTEGER) AS rank FROM ("
    "SELECT fecha, codigo_aerolinea, CAST(sum(vuelos_llegados) AS BIGINT) AS flights, "
    "CAST(sum(vuelos_retraso_15min) AS BIGINT) AS delayed, "
    f"1.0 - {sql_ratio('sum(vuelos_retraso_15min)', 'sum(vuelos_llegados)')} AS on_time_share "
    f"FROM ({MONTHLY_DELAYS_LOAD_SQL}) GROUP BY fecha, codigo_aerolinea)"
)

MONTHLY_DELAY_YOY_SQL = (
    "WITH g AS (SELECT airport, year, month, "
    f"{sql_ratio('sum(delayed_flights)', 'sum(total_flights)')} AS share "
    f"FROM ({FACT_FLIGHT_DELAYS_SQL}) GROUP BY airport, year, month) "
    "SELECT a.airport, a.year, a.month, a.share, b.share AS prev_share, a.share - b.share AS change "
    "FROM g a JOIN g b ON a.airport = b.airport AND a.month = b.month AND a.year = b.year + 1"
)

AIRPORT_NAME_HISTORY_SQL = (
    "SELECT codigo_aeropuerto, aeropuerto, first_month, last_month, months, "
    "max({'l': last_month, 'n': aeropuerto}) OVER (PARTITION BY codigo_aeropuerto).n = aeropuerto AS is_current "
    "FROM (SELECT codigo_aeropuerto, aeropuerto, min(fecha) AS first_month, max(fecha) AS last_month, "
    f"count(DISTINCT fecha) AS months FROM ({MONTHLY_DELAYS_LOAD_SQL}) WHERE aeropuerto IS NOT NULL "
    "GROUP BY codigo_aeropuerto, aeropuerto)"
)
