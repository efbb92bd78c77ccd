"""Quality checks of the sampled flight and hourly station feeds.

Every line is checked before de-duplication, typed by the same rules as its
load; failing lines go to a quarantine table with the names of the rules
they fail, and a report gives the failures per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleaning as C
from tarmac.operators.quality import check
from tarmac.plans import feeds
from tarmac.session import new_location
from tarmac.sources.tables import read_table

# Delay causes the sample file may name.
KNOWN_CAUSES = ["WEATHER", "CARRIER", "NAS", "SECURITY", "LATE_AIRCRAFT", "OTHER"]
# Accepted delay range in minutes.
DELAY_MIN, DELAY_MAX = -120, 1440
SAMPLE_TIMES = [("scheduled_departure", "salida_programada"), ("actual_departure", "salida_real"),
                ("scheduled_arrival", "llegada_programada"), ("actual_arrival", "llegada_real")]


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def flight_rules() -> dict[str, Column]:
    """The six sample-line rules, over typed columns plus the raw text of the line."""
    def in_range(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).between(DELAY_MIN, DELAY_MAX)

    def parses(raw: str, typed: str) -> Column:
        return F.col(raw).isNull() | (F.col(raw) == "") | F.col(typed).isNotNull()

    return {
        "id_present": F.col("flight_id").isNotNull() & (F.trim("flight_id") != ""),
        "required": _all([F.col(c).isNotNull() for c in
                          ["codigo_aeropuerto_origen", "codigo_aeropuerto_destino", "aerolinea", "fecha_vuelo"]]),
        "delay_range": in_range("retraso_salida") & in_range("retraso_llegada"),
        "time_order": F.coalesce(F.col("llegada_real") >= F.col("salida_programada"), F.lit(True)),
        "cause_known": F.col("delay_cause").isNull() | (F.col("delay_cause") == "")
                       | F.col("delay_cause").isin(*KNOWN_CAUSES),
        "timestamps_parse": _all([parses(raw, typed) for raw, typed in SAMPLE_TIMES]),
    }


def quality_check_flights(spark: SparkSession, root: str) -> DataFrame:
    """Check every sampled flight line against six rules; quarantine failures and report per rule."""
    lines = feeds.flight_samples(read_table(spark, root, "flight_samples"), keep_raw=True)
    return check(spark, lines, flight_rules(), new_location(spark, "quality_flights"))


def weather_rules() -> dict[str, Column]:
    """Range and readability rules over typed station lines and their raw text."""
    def within(c: str, lo: float, hi: float) -> Column:
        return F.col(c).isNull() | F.col(c).between(lo, hi)

    speed, gust = F.col("velocidad_viento"), F.col("velocidad_rafaga_viento")
    return {
        "key_readable": F.coalesce(F.trim("STATION") != "", F.lit(False)) & F.col("fecha_medicion").isNotNull(),
        "temp_range": within("temp_ambiente", -80, 135),
        "humidity_range": within("humedad_relativa", 0, 100),
        "wind_range": within("velocidad_viento", 0, 200) & within("velocidad_rafaga_viento", 0, 200)
                      & F.coalesce(gust >= speed, F.lit(True)),
        "dew_order": F.coalesce(F.col("temp_punto_rocio") <= F.col("temp_ambiente"), F.lit(True)),
        "readable": _all([~C.reading_is_unreadable(src) for src, _ in feeds.STATION_READINGS]),
    }


def quality_check_weather(spark: SparkSession, root: str) -> DataFrame:
    """Check every hourly station line against range and readability rules; quarantine failures."""
    lines = feeds.station_observations(read_table(spark, root, "station_readings"), keep_raw=True)
    return check(spark, lines, weather_rules(), new_location(spark, "quality_weather"))


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

def _flight_rules_sql() -> str:
    from tarmac.functions.sqltext import sql_date, sql_int, sql_local_datetime

    typed = {dst: sql_local_datetime(src) for src, dst in SAMPLE_TIMES}
    dep, arr = sql_int("departure_delay_min"), sql_int("arrival_delay_min")
    causes = ", ".join(f"'{c}'" for c in KNOWN_CAUSES)
    fails = {
        "id_present": "flight_id IS NULL OR trim(flight_id) = ''",
        "required": f"origin_airport IS NULL OR dest_airport IS NULL OR airline IS NULL OR {sql_date('flight_date')} IS NULL",
        "delay_range": f"coalesce(NOT ({dep} BETWEEN {DELAY_MIN} AND {DELAY_MAX}), false) "
                       f"OR coalesce(NOT ({arr} BETWEEN {DELAY_MIN} AND {DELAY_MAX}), false)",
        "time_order": f"coalesce({typed['llegada_real']} < {typed['salida_programada']}, false)",
        "cause_known": f"NOT (delay_cause IS NULL OR delay_cause = '' OR delay_cause IN ({causes}))",
        "timestamps_parse": " OR ".join(f"({src} IS NOT NULL AND {src} <> '' AND {typed[dst]} IS NULL)"
                                        for src, dst in SAMPLE_TIMES),
    }
    flags = ", ".join(f"({cond}) AS f_{name}" for name, cond in fails.items())
    any_fail = " OR ".join(f"f_{name}" for name in fails)
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS rule, count(*) AS lines_checked, count(*) FILTER (WHERE {cond}) AS lines_failed FROM f"
        for name, cond in [*[(n, f"f_{n}") for n in fails], ("all", any_fail)])
    return (f"WITH f AS (SELECT {flags} FROM flight_samples) SELECT rule, lines_checked, lines_failed, "
            f"CAST(lines_failed AS DOUBLE) / lines_checked AS fail_share FROM ({rows})")


QUALITY_CHECK_FLIGHTS_SQL = _flight_rules_sql()


def _weather_rules_sql() -> str:
    from tarmac.functions.sqltext import sql_reading

    r = {dst: sql_reading(src) for src, dst in feeds.STATION_READINGS}
    date_ok = ("regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "AND TRY_CAST(replace(DATE, 'T', ' ') AS TIMESTAMP) IS NOT NULL")

    def outside(col: str, lo: int, hi: int) -> str:
        return f"coalesce(NOT ({r[col]} BETWEEN {lo} AND {hi}), false)"

    fails = {
        "key_readable": f"NOT (coalesce(trim(STATION) <> '', false) AND coalesce({date_ok}, false))",
        "temp_range": outside("temp_ambiente", -80, 135),
        "humidity_range": outside("humedad_relativa", 0, 100),
        "wind_range": f"{outside('velocidad_viento', 0, 200)} OR {outside('velocidad_rafaga_viento', 0, 200)} "
                      f"OR coalesce({r['velocidad_rafaga_viento']} < {r['velocidad_viento']}, false)",
        "dew_order": f"coalesce({r['temp_punto_rocio']} > {r['temp_ambiente']}, false)",
        "readable": " OR ".join(f"({src} IS NOT NULL AND {src} <> '' AND {r[dst]} IS NULL)"
                                for src, dst in feeds.STATION_READINGS),
    }
    flags = ", ".join(f"({cond}) AS f_{name}" for name, cond in fails.items())
    any_fail = " OR ".join(f"f_{name}" for name in fails)
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS rule, count(*) AS lines_checked, count(*) FILTER (WHERE {cond}) AS lines_failed FROM f"
        for name, cond in [*[(n, f"f_{n}") for n in fails], ("all", any_fail)])
    return (f"WITH f AS (SELECT {flags} FROM station_readings) SELECT rule, lines_checked, lines_failed, "
            f"CAST(lines_failed AS DOUBLE) / lines_checked AS fail_share FROM ({rows})")


QUALITY_CHECK_WEATHER_SQL = _weather_rules_sql()
