"""Analyses of the live aircraft and weather feeds.

The functions here take the stored aircraft and weather tables (or the
decoded rows) as DataFrames, so they run on the stream's keyed tables as
well as on tables rebuilt from the message log. Airports are matched by
great-circle distance through the broadcast grid of ``functions.geo``; the
flight-weather join looks up each aircraft's airport and hour in a table of
per-airport, per-hour weather lists, so no pairs are emitted per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.geo import airports_within, haversine_km, with_nearest_airport
from tarmac.operators.keyed import latest_by_key
from tarmac.operators.sequence import running_count, with_previous
from tarmac.plans import feeds
from tarmac.plans.warehouse import keyed_rows
from tarmac.sources.tables import read_table

# Search radii in km for aircraft near an airport and for a weather location's airport.
AIRCRAFT_RADIUS_KM = 30.0
WEATHER_RADIUS_KM = 5.0
# Aircraft below this barometric altitude count as low near an airport.
LOW_ALTITUDE = 3000.0


def decoded_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Valid aircraft rows of every message, repeats included, with their message order."""
    spec = feeds.AIRCRAFT
    return spec.typer(read_table(spark, root, "aircraft_messages")).where(spec.storable())


def aircraft_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored aircraft positions: one row per (icao24, time_position), latest message winning."""
    return keyed_rows(read_table(spark, root, "aircraft_messages"), feeds.AIRCRAFT)


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather observations: one row per (lat, lon, dt), latest message winning."""
    return keyed_rows(read_table(spark, root, "weather_messages"), feeds.WEATHER)


def latest_aircraft_position_frame(rows: DataFrame) -> DataFrame:
    """Each aircraft's latest valid row (greatest time_position, then latest message) and its report count.

    The winning row and the count come from one aggregation.
    """
    values = [c for c in S.AIRCRAFT_COLUMNS if c != "icao24"]
    packed = F.struct(F.col("time_position").alias("_t"), *[F.col(o) for o in S.AIRCRAFT_ORDER],
                      F.struct(*values).alias("_v"))
    g = rows.groupBy("icao24").agg(F.max(packed).alias("_w"), F.count(F.lit(1)).alias("reports"))
    return g.select("icao24", *[F.col("_w._v").getField(c).alias(c) for c in values], "reports")


def latest_aircraft_position(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's most recent position report, with its number of valid reports."""
    return latest_aircraft_position_frame(decoded_aircraft(spark, root))


def latest_weather_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Each polled location's latest stored observation and its number of observation times."""
    w = weather_table(spark, root)
    values = ["dt", "temp", "humidity", "wind_speed", "weather_main"]
    g = w.groupBy("lat", "lon").agg(F.max(F.struct(*values)).alias("_w"), F.count(F.lit(1)).alias("observations"))
    return g.select("lat", "lon", *[F.col("_w").getField(c).alias(c) for c in values], "observations")


# Lateness bands in seconds: (name, upper bound, exclusive); the last band is open.
LATENESS_BANDS = [("early", 0), ("under_1m", 60), ("under_10m", 600), ("under_1h", 3600), ("under_6h", 21600)]


def _band(lateness: F.Column) -> F.Column:
    expr = None
    for name, bound in LATENESS_BANDS:
        expr = F.when(lateness < bound, F.lit(name)) if expr is None else expr.when(lateness < bound, F.lit(name))
    return expr.otherwise(F.lit("over_6h"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages per feed and lateness band (broker time minus event time)."""
    a = read_table(spark, root, "aircraft_messages").select(
        "topic", "msg_time", feeds.json_object("value", S.AIRCRAFT_JSON).getField("time").alias("event"))
    w = read_table(spark, root, "weather_messages").select(
        "topic", "msg_time", feeds.json_object("value", S.WEATHER_JSON).getField("dt").alias("event"))
    m = a.unionByName(w).where(F.col("event").isNotNull())
    lateness = (F.unix_timestamp("msg_time") - F.col("event")).cast("bigint")
    return m.select("topic", lateness.alias("lateness")).groupBy("topic", _band(F.col("lateness")).alias("band")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("lateness").alias("max_lateness_s"))


def _undecodable(value: F.Column) -> F.Column:
    """Not well-formed JSON: the whole text cannot be read back as one JSON value."""
    return F.get_json_object(value, "$").isNull()


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: messages, distinct payloads, repeats, undecodable messages and rows collapsed by the key."""
    parts = []
    for table, spec in [("aircraft_messages", feeds.AIRCRAFT), ("weather_messages", feeds.WEATHER)]:
        m = read_table(spark, root, table)
        # Payloads are grouped by a SHA-256 digest, so the shuffle moves 32 bytes per message, not the text.
        counts = m.groupBy("topic", F.sha2("value", 256).alias("_digest")).agg(
            F.count(F.lit(1)).alias("n"), F.max(_undecodable(F.col("value")).cast("int")).alias("bad"))
        c = counts.groupBy("topic").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_values"),
                                        F.sum(F.col("n") * F.col("bad")).alias("undecodable"))
        typed = spec.typer(m, extra=("topic",)).where(spec.storable())
        per_key = typed.groupBy("topic", *spec.key).agg(F.count(F.lit(1)).alias("n"))
        rows = per_key.groupBy("topic").agg(F.sum("n").alias("valid_rows"), F.count(F.lit(1)).alias("stored_rows"))
        parts.append(c.join(rows, "topic", "left").fillna(0, ["valid_rows", "stored_rows"]))
    out = parts[0].unionByName(parts[1])
    return out.select("topic", "messages", "distinct_values",
                      (F.col("messages") - F.col("distinct_values")).alias("repeated"), "undecodable",
                      "valid_rows", "stored_rows", (F.col("valid_rows") - F.col("stored_rows")).alias("collapsed"))


def aircraft_hourly_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: exact valid positions and an estimate (HyperLogLog, 1% error) of distinct aircraft."""
    rows = decoded_aircraft(spark, root)
    return rows.groupBy(F.date_trunc("hour", "time_position").alias("hour")).agg(
        F.count(F.lit(1)).alias("positions"), F.approx_count_distinct("icao24", 0.01).alias("aircraft_approx"))


TRACK_GAP_S = 30 * 60


def aircraft_tracks_frame(positions: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """Tracks per aircraft, split at gaps over ``gap_s`` seconds, with distance flown.

    Both passes over each aircraft's history use the bucketed sequence
    operators, so one busy aircraft does not end up whole in one task.
    """
    p = positions.select("icao24", "time_position", "callsign", "latitude", "longitude")
    p = with_previous(p, ["icao24"], "time_position", [])
    gap = F.unix_timestamp("time_position") - F.unix_timestamp(F.col("_prev.time_position"))
    p = p.withColumn("_start", F.col("_prev").isNull() | (gap > gap_s)).drop("_prev")
    p = running_count(p, ["icao24"], "time_position", "_start", "track_no")
    located = p.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = with_previous(located, ["icao24"], "time_position", ["track_no", "latitude", "longitude"])
    step = F.when(F.col("_prev.track_no") == F.col("track_no"),
                  haversine_km(F.col("_prev.latitude"), F.col("_prev.longitude"), F.col("latitude"), F.col("longitude")))
    dist = located.groupBy("icao24", "track_no").agg(F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"))
    name = F.trim("callsign")
    tracks = p.groupBy("icao24", "track_no").agg(
        F.min("time_position").alias("start_time"), F.max("time_position").alias("end_time"),
        F.count(F.lit(1)).alias("positions"), F.mode(F.when(name != "", name), True).alias("callsign"))
    out = tracks.join(dist, ["icao24", "track_no"], "left")
    return out.select("icao24", F.col("track_no").cast("int").alias("track_no"), "start_time", "end_time",
                      "positions", "callsign", F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"))


def aircraft_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's stored positions split into tracks at gaps over 30 minutes."""
    return aircraft_tracks_frame(aircraft_table(spark, root))


def aircraft_near_airports_frame(positions: DataFrame, airports: DataFrame) -> DataFrame:
    p = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "icao24", "time_position", "latitude", "longitude", "on_ground", "baro_altitude")
    near = airports_within(p, airports, "latitude", "longitude", AIRCRAFT_RADIUS_KM)
    low = F.coalesce(F.col("on_ground"), F.lit(False)) | F.coalesce(F.col("baro_altitude") < LOW_ALTITUDE, F.lit(False))
    near = near.where(low)
    per_aircraft = near.groupBy("airport_code", F.date_trunc("hour", "time_position").alias("hour"), "icao24").agg(
        F.max(F.coalesce(F.col("on_ground"), F.lit(False))).alias("_g"))
    return per_aircraft.groupBy("airport_code", "hour").agg(
        F.count(F.lit(1)).alias("aircraft"), F.count_if("_g").alias("on_ground"))


def aircraft_near_airports(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and hour: distinct aircraft low and within 30 km, and how many were on the ground."""
    return aircraft_near_airports_frame(aircraft_table(spark, root), read_table(spark, root, "airports"))


def takeoffs(positions: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """On-ground rows followed, within ``gap_s`` seconds, by an airborne one: both times and the ground row's place.

    Rows that don't say whether the aircraft is on the ground are passed over.
    """
    p = positions.where(F.col("on_ground").isNotNull()).select(
        "icao24", "time_position", "on_ground", "latitude", "longitude")
    p = with_previous(p, ["icao24"], "time_position", ["on_ground", "latitude", "longitude"])
    gap = F.unix_timestamp("time_position") - F.unix_timestamp(F.col("_prev.time_position"))
    return p.where(F.col("_prev.on_ground") & ~F.col("on_ground") & (gap <= gap_s)).select(
        "icao24", F.col("_prev.time_position").alias("ground_time"), F.col("time_position").alias("airborne_time"),
        F.col("_prev.latitude").alias("latitude"), F.col("_prev.longitude").alias("longitude"))


def ground_movements_frame(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Take-offs with the nearest airport of the ground row, NULL if none is in range."""
    return located_positions(takeoffs(positions), airports).select("icao24", "ground_time", "airborne_time", "airport_code")


# --- flights with live weather ------------------------------------------------------------

JOIN_WEATHER = ["temp", "wind_speed", "visibility", "weather_main"]


def located_positions(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the nearest airport of each aircraft row within range, and its distance; both NULL if there is none."""
    return with_nearest_airport(positions, airports, "latitude", "longitude", AIRCRAFT_RADIUS_KM)


def located_weather(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the airport that each weather row is measured at, NULL if there is none."""
    return with_nearest_airport(weather, airports, "lat", "lon", WEATHER_RADIUS_KM).drop("distance_km")


def with_latest_weather(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``weather_dt`` and the weather columns: the airport's latest observation of the hour before each aircraft row.

    Both sides have an ``airport_code``; aircraft rows without one, or without such weather, get NULLs. The rows of an
    airport and clock hour are read once in order of time, and each observation also goes to the next hour, which its
    60 minutes reach into. So nothing is gathered into lists, and a busy airport is split by hour.
    """
    hour, values = F.expr("interval 1 hour"), ["dt", *JOIN_WEATHER]
    seen = weather.where(F.col("airport_code").isNotNull()).select(
        "airport_code", F.explode(F.array(F.date_trunc("hour", "dt"), F.date_trunc("hour", "dt") + hour)).alias("_hour"),
        F.col("dt").alias("_time"), F.struct(*values).alias("_seen"))
    rows = positions.select("airport_code", F.date_trunc("hour", "time_position").alias("_hour"), F.col("time_position").alias("_time"),
                            F.struct(*positions.columns).alias("_row"))
    # At the same time, observations come before aircraft.
    order = Window.partitionBy("airport_code", "_hour").orderBy("_time", F.col("_row").isNotNull(), "_seen")
    both = rows.where("airport_code is not null").unionByName(seen, allowMissingColumns=True)
    latest = F.last("_seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_latest", latest).where(F.col("_row").isNotNull())
    found = found.withColumn("_latest", F.when(F.col("_latest.dt") >= F.col("_time") - hour, F.col("_latest")))
    alone = rows.where("airport_code is null").withColumn("_latest", F.lit(None).cast(found.schema["_latest"].dataType))
    return found.select("_row", "_latest").unionByName(alone.select("_row", "_latest")).select(
        "_row.*", F.col("_latest.dt").alias("weather_dt"), *[F.col(f"_latest.{c}").alias(c) for c in JOIN_WEATHER])


JOINED_COLUMNS = ["icao24", "time_position", "airport_code", "distance_km", "on_ground", "baro_altitude", "weather_dt", *JOIN_WEATHER]


def live_flight_weather_frame(positions: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Aircraft near an airport with the airport's latest weather from the hour before; others are left out."""
    joined = with_latest_weather(located_positions(positions, airports), located_weather(weather, airports))
    return joined.where(F.col("weather_dt").isNotNull()).select(*JOINED_COLUMNS)


RISK_LEVELS = ["low", "medium", "high"]


def _risk(weather_main: F.Column, visibility: F.Column, wind: F.Column) -> F.Column:
    """2 high, 1 medium, 0 low; a NULL value meets no test."""
    high = ((weather_main == "Thunderstorm") | (visibility < 1000) | (wind > 15))
    medium = (weather_main.isin("Rain", "Snow", "Fog") | (visibility < 5000) | (wind > 10))
    return F.when(F.coalesce(high, F.lit(False)), 2).when(F.coalesce(medium, F.lit(False)), 1).otherwise(0)


def airport_risk_frame(joined: DataFrame, minutes: int = 15) -> DataFrame:
    """Per airport and tumbling window: aircraft, aircraft at risk, and the highest risk level."""
    r = joined.select("airport_code", F.window("time_position", f"{minutes} minutes").getField("start")
                      .alias("window_start"), "icao24",
                      _risk(F.col("weather_main"), F.col("visibility"), F.col("wind_speed")).alias("_risk"))
    per_aircraft = r.groupBy("airport_code", "window_start", "icao24").agg(F.max("_risk").alias("_risk"))
    g = per_aircraft.groupBy("airport_code", "window_start").agg(
        F.count(F.lit(1)).alias("aircraft"), F.count_if(F.col("_risk") >= 1).alias("aircraft_at_risk"),
        F.max("_risk").alias("_level"))
    level = F.element_at(F.array(*[F.lit(x) for x in RISK_LEVELS]), F.col("_level") + 1)
    return g.select("airport_code", "window_start", "aircraft", "aircraft_at_risk", level.alias("risk_level"))


def weather_window_means_frame(weather: DataFrame) -> DataFrame:
    """Hourly observations, mean temperature and maximum wind per polled location."""
    return weather.groupBy("lat", "lon", F.window("dt", "1 hour").getField("start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temp").alias("mean_temp"),
        F.max("wind_speed").alias("max_wind_speed"))


def live_daily_weather(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Daily weather per airport from live observations within 5 km of it, in the batch view's units."""
    w = with_nearest_airport(weather, airports, "lat", "lon", WEATHER_RADIUS_KM).where(
        F.col("airport_code").isNotNull())
    precip = F.when(F.col("rain_1h").isNotNull() | F.col("snow_1h").isNotNull(),
                    F.coalesce(F.col("rain_1h"), F.lit(0.0)) + F.coalesce(F.col("snow_1h"), F.lit(0.0)))
    return w.groupBy("airport_code", F.to_date("dt").alias("date")).agg(
        (F.avg("temp") - 273.15).alias("temperature_c"), (F.avg("wind_speed") * 1.943844).alias("wind_speed_kt"),
        (F.avg("visibility") / 1000.0).alias("visibility_km"),
        F.sum(precip).cast("double").alias("precip_mm"),
        F.max(F.coalesce(F.col("weather_main") == "Thunderstorm", F.lit(False)).cast("int")).alias("storm_flag"))


SERVING_COLUMNS = ["temperature_c", "wind_speed_kt", "visibility_km", "precip_mm", "storm_flag"]


def serving_view(batch_daily: DataFrame, live_daily: DataFrame) -> DataFrame:
    """One row per (airport, date) from either view; the batch row wins when both have the day."""
    b = batch_daily.select("airport_code", "date", F.lit("batch").alias("source"), *SERVING_COLUMNS,
                           F.lit(1).alias("_prio"))
    v = live_daily.select("airport_code", "date", F.lit("live").alias("source"), *SERVING_COLUMNS,
                          F.lit(0).alias("_prio"))
    return latest_by_key(b.unionByName(v), ["airport_code", "date"], ["_prio"]).drop("_prio")


def stream_latency_frame(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport and hour of position time: reports within 30 km and their delivery lag in seconds.

    The lag is broker time minus position time, for every valid report
    (repeats included, since each delivery is a report that arrived).
    Percentiles use value-count buffers, so a busy airport stays bounded.
    """
    p = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "icao24", "time_position", "msg_time", "latitude", "longitude")
    near = with_nearest_airport(p, airports, "latitude", "longitude", AIRCRAFT_RADIUS_KM).where(
        F.col("airport_code").isNotNull())
    lag = (F.unix_timestamp("msg_time") - F.unix_timestamp("time_position")).cast("bigint")
    return near.groupBy("airport_code", F.date_trunc("hour", "time_position").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"),
        F.percentile(lag, 0.5).alias("median_lag_s"), F.max(lag).alias("max_lag_s"))


def stream_latency_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """How late live aircraft reports arrive near each airport, per hour."""
    return stream_latency_frame(decoded_aircraft(spark, root), read_table(spark, root, "airports"))
