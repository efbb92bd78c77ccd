"""Typing of the raw feeds.

Each feed function takes the feed as read (every value text, plus its
delivery columns) and returns typed, renamed columns in one ``select``. None
of them filters, aggregates or shuffles; the load rules (required columns,
set-aside rows, the key and the winning order) are declared in ``FeedSpec``
so that loads, audits and quality checks share them. All functions work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import cleaning as C


def flight_details(raw: DataFrame) -> DataFrame:
    """Detailed flight lines to typed flights (one per line, delivery columns kept).

    Names are trimmed; status flags become booleans; the cancellation code is
    kept only for cancelled flights; clocks are placed on the flight date with
    no rollover past midnight; minute counts are truncated whole numbers; the
    five cause durations ``HH:MM`` become minutes, 0 when unreadable.

    The date and the cancelled flag are computed in a first projection and
    referenced by name afterwards, so each is evaluated once per line.
    """
    clocks = [("Scheduled_Departure_Time", "salida_programada"), ("Actual_Departure_Time", "salida_real"),
              ("Scheduled_Arrival_Time", "llegada_programada"), ("Actual_Arrival_Time", "llegada_real")]
    first = raw.select(
        "*",
        C.parse_date("Flight_Date").alias("fecha_vuelo"),
        C.differs_flag("Cancelled_Flag", "Not Cancelled").alias("cancelado"),
    )
    return first.select(
        "batch_id", "line_no", "fecha_vuelo",
        F.trim("Origin_City").alias("ciudad_origen"),
        F.trim("Airline_Name").alias("aerolinea"),
        F.trim("Destination_City").alias("ciudad_destino"),
        C.equals_flag("Diverted_Flag", "Diverted").alias("desviado"),
        "cancelado",
        F.when(F.col("cancelado"), F.col("Cancellation_Code")).alias("codigo_cancelacion"),
        *[C.date_at_clock("fecha_vuelo", src).alias(dst) for src, dst in clocks],
        *[C.text_to_int(src).alias(dst) for src, dst in [
            ("Departure_Delay_Minutes", "retraso_salida"),
            ("Arrival_Delay_Minutes", "retraso_llegada"),
            ("Scheduled_Elapsed_Time_Minutes", "tiempo_programado_vuelo"),
            ("Actual_Elapsed_Time_Minutes", "tiempo_real_vuelo")]],
        *[C.duration_to_minutes(src).alias(dst) for src, dst in [
            ("Weather_Delay_HH_MM", "retraso_clima"),
            ("NAS_Delay_HH_MM", "retraso_nas"),
            ("Carrier_Delay_HH_MM", "retraso_aerolinea"),
            ("Late_Aircraft_Delay_HH_MM", "retraso_aeronave_tardia"),
            ("Security_Delay_HH_MM", "retraso_seguridad")]],
    )


# Monthly file columns and the stored names they map to.
MONTHLY_COUNTS = [("arr_flights", "vuelos_llegados"), ("arr_del15", "vuelos_retraso_15min"),
                  ("arr_diverted", "vuelos_desviados"), ("arr_cancelled", "vuelos_cancelados")]
MONTHLY_MINUTES = [("weather_delay", "retrasos_clima"), ("nas_delay", "retrasos_nas"),
                   ("carrier_delay", "retrasos_aerolinea"), ("late_aircraft_delay", "retrasos_aeronave_tardia"),
                   ("security_delay", "retrasos_seguridad"), ("arr_delay", "total_retrasos"),
                   ("avg_arr_delay_min", "retraso_promedio_llegada")]


def monthly_delays(raw: DataFrame) -> DataFrame:
    """Monthly airport-and-carrier lines to typed rows; no aggregation.

    Codes and names are copied unchanged. Counts are truncated whole numbers,
    minutes are floats, and the delayed share becomes a percentage.
    """
    return raw.select(
        "batch_id", "line_no",
        C.month_start("year", "month").alias("fecha"),
        F.col("airport").alias("codigo_aeropuerto"),
        F.col("carrier").alias("codigo_aerolinea"),
        F.col("airport_name").alias("aeropuerto"),
        F.col("carrier_name").alias("aerolinea"),
        *[C.text_to_int(src).alias(dst) for src, dst in MONTHLY_COUNTS],
        *[C.text_to_float(src).alias(dst) for src, dst in MONTHLY_MINUTES],
        (C.text_to_double("pct_arr_del15") * 100).cast("float").alias("pct_vuelos_retraso_15min"),
    )


def flight_samples(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Sampled flight lines to typed rows; ids, codes and causes are kept as given.

    With ``keep_raw`` every raw text column is kept beside the typed ones.
    """
    return raw.select(
        *(["*"] if keep_raw else ["batch_id", "line_no"]),
        F.col("flight_id").alias("id_vuelo"),
        F.col("origin_airport").alias("codigo_aeropuerto_origen"),
        F.col("dest_airport").alias("codigo_aeropuerto_destino"),
        F.col("airline").alias("aerolinea"),
        C.parse_date("flight_date").alias("fecha_vuelo"),
        *[C.parse_local_datetime(src).alias(dst) for src, dst in [
            ("scheduled_departure", "salida_programada"), ("actual_departure", "salida_real"),
            ("scheduled_arrival", "llegada_programada"), ("actual_arrival", "llegada_real")]],
        C.text_to_int("departure_delay_min").alias("retraso_salida"),
        C.text_to_int("arrival_delay_min").alias("retraso_llegada"),
        F.col("delay_cause").alias("causa_retraso"),
    )


# Station file columns read as floats, with their stored names.
STATION_READINGS = [
    ("LATITUDE", "lat"), ("LONGITUDE", "lon"), ("ELEVATION", "elev"),
    ("HourlyAltimeterSetting", "ajuste_barometrico"), ("HourlyDewPointTemperature", "temp_punto_rocio"),
    ("HourlyDryBulbTemperature", "temp_ambiente"), ("HourlyPrecipitation", "precipitacion"),
    ("HourlyPressureTendency", "tendencia_presion"), ("HourlyRelativeHumidity", "humedad_relativa"),
    ("HourlySeaLevelPressure", "presion_nivel_mar"), ("HourlyVisibility", "visibilidad"),
    ("HourlyWetBulbTemperature", "temperatura_bulbo_humedo"), ("HourlyWindDirection", "direccion_viento"),
    ("HourlyWindGustSpeed", "velocidad_rafaga_viento"), ("HourlyWindSpeed", "velocidad_viento"),
]


def station_observations(raw: DataFrame, keep_raw_weather: bool = False, keep_raw: bool = False) -> DataFrame:
    """Hourly station lines to the 21 typed columns of the station time series.

    With ``keep_raw_weather`` the present-weather text is kept as
    ``raw_weather``, for storm flags that must read the code itself; with
    ``keep_raw`` every raw text column is kept beside the typed ones.
    """
    readings = {dst: C.clean_reading(src).alias(dst) for src, dst in STATION_READINGS}
    special = {
        "estacion_m": F.trim("STATION").alias("estacion_m"),
        "fecha_medicion": C.parse_station_time("DATE").alias("fecha_medicion"),
        "nombre_estacion_m": F.trim("NAME").alias("nombre_estacion_m"),
        "tipo_condicion_climatica": C.weather_condition("HourlyPresentWeatherType").alias("tipo_condicion_climatica"),
        "cambio_presion_atmosferica": F.trim("HourlyPressureChange").alias("cambio_presion_atmosferica"),
        "condiciones_cielo": F.trim("HourlySkyConditions").alias("condiciones_cielo"),
    }
    cols = [special.get(c, readings.get(c)) for c in S.STATION_COLUMNS]
    extra = [F.col("HourlyPresentWeatherType").alias("raw_weather")] if keep_raw_weather else []
    return raw.select(*(["*"] if keep_raw else ["batch_id", "line_no"]), *cols, *extra)


def is_json(value: str | Column) -> Column:
    """Whether the text is one complete JSON value: as the only element of a JSON array."""
    v = F.btrim(F.col(value) if isinstance(value, str) else value, F.lit(" \t\r\n"))
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False))


def state_slot(state: Column, slot: int) -> Column:
    """A slot of an aircraft state with its JSON type; NULL if it is missing or the state isn't an array."""
    return F.try_variant_get(state, f"$[{slot}]", "variant")


def json_object(value: str | Column, schema) -> Column:
    """``value`` decoded with ``schema`` when it is a well-formed JSON object, else NULL.

    ``from_json`` alone returns the fields it read before a truncation and
    ignores text after the object.
    """
    v = F.btrim(F.col(value) if isinstance(value, str) else value, F.lit(" \t\r\n"))
    return F.when(v.startswith("{") & v.endswith("}") & is_json(v), F.from_json(v, schema))


def decode_aircraft(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Aircraft snapshot messages to one row per state, typed by slot.

    Broken JSON and NULL or empty state lists give no rows. A missing slot or
    a value of the wrong type is NULL. Callsigns keep their padding. The
    message order columns and the state's position are kept for upserts;
    ``extra`` message columns are carried through.
    """
    decoded = messages.select(*extra, *S.MESSAGE_ORDER, json_object("value", S.AIRCRAFT_JSON).alias("j"))
    states = decoded.select(*extra, *S.MESSAGE_ORDER, F.posexplode("j.states").alias("state_pos", "s"))
    typed = []
    for slot, name, dtype in S.AIRCRAFT_SLOTS:
        v = C.json_value(state_slot(F.col("s"), slot), dtype)
        typed.append((F.timestamp_seconds(v) if name == "time_position" else v).alias(name))
    return states.select(*extra, *S.MESSAGE_ORDER, "state_pos", *typed).select(
        *S.AIRCRAFT_COLUMNS, *S.AIRCRAFT_ORDER, *extra)


def decode_weather(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Weather observation messages to 14 flat columns, one row per message.

    Undecodable messages come out with every column NULL (so a NULL ``lat``
    marks them). ``extra`` message columns are carried through. Absent paths, an empty ``weather`` list or a wrongly typed
    value give NULL in that column only. Only the first weather entry counts.
    """
    j = F.col("j")
    first = F.get(j.getField("weather"), 0)
    return messages.select(*extra, *S.MESSAGE_ORDER, json_object("value", S.WEATHER_JSON).alias("j")).select(
        j.getField("coord").getField("lat").alias("lat"),
        j.getField("coord").getField("lon").alias("lon"),
        F.timestamp_seconds(j.getField("dt")).alias("dt"),
        j.getField("main").getField("temp").alias("temp"),
        j.getField("main").getField("humidity").alias("humidity"),
        j.getField("clouds").getField("all").alias("clouds"),
        j.getField("visibility").alias("visibility"),
        j.getField("wind").getField("speed").alias("wind_speed"),
        j.getField("wind").getField("deg").alias("wind_deg"),
        j.getField("wind").getField("gust").alias("wind_gust"),
        j.getField("rain").getField("1h").alias("rain_1h"),
        j.getField("snow").getField("1h").alias("snow_1h"),
        C.json_value(first.getField("main"), "string").alias("weather_main"),
        C.json_value(first.getField("description"), "string").alias("weather_description"),
        *S.MESSAGE_ORDER, *extra,
    )


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is typed and loaded.

    ``required``: a row lacking one of these is dropped as invalid.
    ``aside``: a valid row lacking one of these is set aside, not stored.
    """

    name: str
    typer: Callable[[DataFrame], DataFrame]
    key: list[str]
    order: list[str]
    columns: list[str]
    required: list[str]
    aside: list[str]
    # Raw columns whose NULL makes a line a set-aside candidate (a pushed-down pre-filter).
    aside_raw: tuple[str, ...] = ()

    def valid(self) -> Column:
        return _all_present(self.required)

    def set_aside(self) -> Column:
        return self.valid() & ~_all_present(self.aside) if self.aside else F.lit(False)

    def storable(self) -> Column:
        return self.valid() & _all_present(self.aside)


FLIGHTS = FeedSpec("flights", flight_details, S.FLIGHT_KEY, S.DELIVERY_ORDER, S.FLIGHT_COLUMNS,
                   ["fecha_vuelo", "ciudad_origen"], ["aerolinea"], ("Airline_Name",))
FLIGHTS_WIDE = FeedSpec("flights_wide", flight_details, S.FLIGHT_WIDE_KEY, S.DELIVERY_ORDER,
                        S.FLIGHT_WIDE_COLUMNS, ["fecha_vuelo", "ciudad_origen"], [])
MONTHLY = FeedSpec("monthly", monthly_delays, S.MONTHLY_KEY, S.DELIVERY_ORDER, S.MONTHLY_COLUMNS,
                   ["fecha", "codigo_aeropuerto"], ["codigo_aerolinea"], ("carrier",))
SAMPLES = FeedSpec("samples", flight_samples, S.SAMPLE_KEY, S.DELIVERY_ORDER, S.SAMPLE_COLUMNS,
                   ["id_vuelo"], [])
STATIONS = FeedSpec("stations", station_observations, S.STATION_KEY, S.DELIVERY_ORDER, S.STATION_COLUMNS,
                    ["estacion_m", "fecha_medicion"], [])
AIRCRAFT = FeedSpec("aircraft", decode_aircraft, S.AIRCRAFT_KEY, S.AIRCRAFT_ORDER, S.AIRCRAFT_COLUMNS,
                    ["icao24", "time_position"], [])
WEATHER = FeedSpec("weather", decode_weather, S.WEATHER_KEY, S.MESSAGE_ORDER, S.WEATHER_COLUMNS,
                   ["lat"], ["lon", "dt"])
