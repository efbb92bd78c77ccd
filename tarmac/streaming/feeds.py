"""The aircraft and weather streams into their keyed tables.

Messages are decoded with a declared schema as they arrive, rows lacking a
required field are dropped or set aside, and each micro-batch is upserted
into the keyed table (aircraft every 15 s, weather every 30 s), with offsets
kept in a checkpoint folder so a restarted stream resumes where it stopped.
Nothing is discarded for lateness: an old message lands under its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable
from tarmac.plans import feeds
from tarmac.plans.feeds import FeedSpec
from tarmac.session import new_location
from tarmac.sources.messages import message_stream_from_files, stored_messages
from tarmac.streaming.upserts import BatchWriter, drain, keyed_writer, start_upsert_stream

# Triggers of the long-running streams.
AIRCRAFT_TRIGGER = {"processingTime": "15 seconds"}
WEATHER_TRIGGER = {"processingTime": "30 seconds"}
# Trigger of a run that consumes the messages available now and stops.
BACKLOG_TRIGGER = {"availableNow": True}


def keyed_stream_table(spark: SparkSession, spec: FeedSpec, path: str) -> KeyedTable:
    return KeyedTable(spark, path, list(spec.key), list(spec.order), list(spec.columns))


def run_feed_stream(spark: SparkSession, messages: DataFrame, spec: FeedSpec, table: KeyedTable,
                    checkpoint: str, trigger: dict, writer: BatchWriter | None = None,
                    name: str | None = None, until_drained: bool = True, **retry) -> KeyedTable:
    """Decode a message stream by ``spec`` and upsert it into ``table``.

    With ``until_drained`` the call waits for the query to stop, which an
    ``availableNow`` trigger does once the backlog is consumed; otherwise the
    stream keeps running on its trigger and its handle is reachable through
    ``spark.streams``.
    """
    query = start_upsert_stream(spec.typer(messages), spec, writer or keyed_writer(table), checkpoint,
                                trigger, name, **retry)
    if until_drained:
        drain(query)
    return table


def feed_stream(messages: DataFrame, spec: FeedSpec, trigger: dict, table_path: str | None = None,
                checkpoint: str | None = None) -> DataFrame:
    """Stream ``messages``, from files or Kafka, into the keyed table of ``spec`` and return what it holds.

    A long-running trigger leaves the stream running and returns at once; read the table at ``table_path`` again for
    newer rows. A table that no batch has written yet reads as empty. Give both paths to resume a stream.
    """
    spark = messages.sparkSession
    table = keyed_stream_table(spark, spec, table_path or new_location(spark, f"{spec.name}_stream_table"))
    run_feed_stream(spark, messages, spec, table, checkpoint or new_location(spark, f"{spec.name}_checkpoint"), trigger,
                    until_drained=trigger.get("availableNow", False))
    if table.has_loads():
        return table.read()
    return spark.createDataFrame([], spec.typer(messages).select(*spec.columns).schema)


def aircraft_stream(spark: SparkSession, root: str, trigger: dict | None = None) -> DataFrame:
    """Aircraft snapshots streamed into the position table keyed by (icao24, time_position).

    By default the stored messages below ``root`` are consumed and the stream
    stops; pass ``AIRCRAFT_TRIGGER`` to keep it running every 15 seconds.
    """
    messages = stored_messages(spark, root, "aircraft_messages")
    return feed_stream(messages, feeds.AIRCRAFT, trigger or BACKLOG_TRIGGER)


def weather_stream(spark: SparkSession, root: str, trigger: dict | None = None) -> DataFrame:
    """Weather observations streamed into the table keyed by (lat, lon, dt).

    By default the stored messages are consumed and the stream stops; pass
    ``WEATHER_TRIGGER`` to keep it running every 30 seconds.
    """
    messages = stored_messages(spark, root, "weather_messages")
    return feed_stream(messages, feeds.WEATHER, trigger or BACKLOG_TRIGGER)


def compare_tables(live: DataFrame, replay: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either table by key, with presence flags and whether all values match.

    Both tables are keyed, so one full outer join on the key (NULLs equal)
    lines them up; value equality is NULL-safe.
    """
    values = [c for c in live.columns if c not in keys]
    a = live.select(*keys, F.struct(*values).alias("_a"))
    b = replay.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.struct(*values).alias("_b"))
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[f"_b_{k}"])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full")
    return j.select(*[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys],
                    F.col("_a").isNotNull().alias("in_live"), F.col("_b").isNotNull().alias("in_replay"),
                    (F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_a").eqNullSafe(F.col("_b")))
                    .alias("same_values"))


def replay_weather(spark: SparkSession, source: str, pattern: str = "weather_messages.parquet") -> KeyedTable:
    """Rebuild the weather table from the start of the message log.

    Uses a new checkpoint folder and writes to a new location; the live
    table is only read.
    """
    messages = message_stream_from_files(spark, source, pattern=pattern)
    table = keyed_stream_table(spark, feeds.WEATHER, new_location(spark, "weather_replay_table"))
    return run_feed_stream(spark, messages, feeds.WEATHER, table, new_location(spark, "weather_replay_checkpoint"),
                           BACKLOG_TRIGGER)


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

def _json_typed(path: str, kind: str) -> str:
    """A JSON path read with the declared type; a value of another JSON type is NULL."""
    t = f"json_type(value, '{path}')"
    if kind == "float":
        return f"(CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '{path}') AS FLOAT) END)"
    if kind == "int":
        return f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '{path}') AS INTEGER) END)"
    if kind == "bigint":
        return f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '{path}') AS BIGINT) END)"
    return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(value, '{path}') END)"


_WEATHER_FIELDS = [("lat", "$.coord.lat", "float"), ("lon", "$.coord.lon", "float"), ("dt", "$.dt", "bigint"),
                   ("temp", "$.main.temp", "float"), ("humidity", "$.main.humidity", "int"),
                   ("clouds", "$.clouds.all", "int"), ("visibility", "$.visibility", "int"),
                   ("wind_speed", "$.wind.speed", "float"), ("wind_deg", "$.wind.deg", "int"),
                   ("wind_gust", "$.wind.gust", "float"), ("rain_1h", '$.rain."1h"', "float"),
                   ("snow_1h", '$.snow."1h"', "float"), ("weather_main", "$.weather[0].main", "string"),
                   ("weather_description", "$.weather[0].description", "string")]

_WEATHER_DECODED_SQL = (
    "SELECT " + ", ".join(
        (f"make_timestamp({_json_typed(path, kind)} * 1000000) AS {name}" if name == "dt"
         else f"{_json_typed(path, kind)} AS {name}") for name, path, kind in _WEATHER_FIELDS)
    + ", msg_time, \"partition\", \"offset\" FROM weather_messages "
    "WHERE json_valid(value) AND json_type(value) = 'OBJECT'"
)

WEATHER_STREAM_SQL = (
    "SELECT * EXCLUDE (msg_time, \"partition\", \"offset\", _rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY lat, lon, dt ORDER BY msg_time DESC, \"partition\" DESC, \"offset\" DESC) AS _rn FROM ("
    + _WEATHER_DECODED_SQL + ") WHERE lat IS NOT NULL AND lon IS NOT NULL AND dt IS NOT NULL) WHERE _rn = 1"
)

LATEST_WEATHER_BY_LOCATION_SQL = (
    "SELECT lat, lon, max_by({'dt': dt, 'temp': temp, 'humidity': humidity, 'wind_speed': wind_speed, "
    "'weather_main': weather_main}, dt) AS w, count(*) AS observations FROM (" + WEATHER_STREAM_SQL + ") "
    "GROUP BY lat, lon"
)
LATEST_WEATHER_BY_LOCATION_SQL = (
    "SELECT lat, lon, w.dt AS dt, w.temp AS temp, w.humidity AS humidity, w.wind_speed AS wind_speed, "
    f"w.weather_main AS weather_main, observations FROM ({LATEST_WEATHER_BY_LOCATION_SQL})"
)

WEATHER_WINDOW_MEANS_SQL = (
    "SELECT lat, lon, date_trunc('hour', dt) AS window_start, count(*) AS observations, "
    "avg(CAST(temp AS DOUBLE)) AS mean_temp, max(wind_speed) AS max_wind_speed "
    "FROM (" + WEATHER_STREAM_SQL + ") GROUP BY ALL"
)
