"""Declared schemas and keys of the feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Order of deliveries: a greater (batch_id, line_no) is a later line.
DELIVERY_ORDER = ["batch_id", "line_no"]
# Order of messages: broker time, then partition and offset, then the slot in a snapshot.
MESSAGE_ORDER = ["msg_time", "partition", "offset"]
AIRCRAFT_ORDER = MESSAGE_ORDER + ["state_pos"]

FLIGHT_KEY = ["fecha_vuelo", "ciudad_origen", "aerolinea"]
FLIGHT_WIDE_KEY = ["fecha_vuelo", "ciudad_origen", "aerolinea", "ciudad_destino", "salida_programada"]
MONTHLY_KEY = ["fecha", "codigo_aeropuerto", "codigo_aerolinea"]
SAMPLE_KEY = ["id_vuelo"]
STATION_KEY = ["estacion_m", "fecha_medicion"]
AIRCRAFT_KEY = ["icao24", "time_position"]
WEATHER_KEY = ["lat", "lon", "dt"]

# Columns of a message as read from a topic (Kafka's "timestamp" is msg_time).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Aircraft snapshot: a state keeps its JSON type, so that one that isn't an array doesn't spoil the others.
AIRCRAFT_JSON = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("states", T.ArrayType(T.VariantType())),
])

# Slots of an aircraft state (counted from 0) and their stored names and types.
AIRCRAFT_SLOTS = [
    (0, "icao24", "string"),
    (1, "callsign", "string"),
    (2, "origin_country", "string"),
    (3, "time_position", "bigint"),
    (5, "longitude", "double"),
    (6, "latitude", "double"),
    (7, "baro_altitude", "double"),
    (8, "on_ground", "boolean"),
    (9, "velocity", "double"),
    (10, "true_track", "double"),
    (13, "geo_altitude", "double"),
]


# Weather observation: the paths read. A number of the wrong type becomes NULL; texts keep their JSON type to be checked.
WEATHER_JSON = (
    "coord struct<lat: float, lon: float>, dt bigint, main struct<temp: float, humidity: int>, clouds struct<`all`: int>, "
    "visibility int, wind struct<speed: float, deg: int, gust: float>, rain struct<`1h`: float>, snow struct<`1h`: float>, "
    "weather array<struct<main: variant, description: variant>>")

AIRCRAFT_COLUMNS = ["icao24", "time_position", "callsign", "origin_country", "longitude", "latitude",
                    "baro_altitude", "on_ground", "velocity", "true_track", "geo_altitude"]
WEATHER_COLUMNS = ["lat", "lon", "dt", "temp", "humidity", "clouds", "visibility", "wind_speed",
                   "wind_deg", "wind_gust", "rain_1h", "snow_1h", "weather_main", "weather_description"]

FLIGHT_COLUMNS = ["fecha_vuelo", "ciudad_origen", "aerolinea", "ciudad_destino", "desviado", "cancelado",
                  "codigo_cancelacion", "salida_programada", "salida_real", "llegada_programada",
                  "llegada_real", "retraso_salida", "retraso_llegada", "tiempo_programado_vuelo",
                  "tiempo_real_vuelo", "retraso_clima", "retraso_nas", "retraso_aerolinea",
                  "retraso_aeronave_tardia", "retraso_seguridad"]
FLIGHT_WIDE_COLUMNS = ["fecha_vuelo", "ciudad_origen", "aerolinea", "ciudad_destino", "salida_programada",
                       "desviado", "cancelado", "codigo_cancelacion", "salida_real", "llegada_programada",
                       "llegada_real", "retraso_salida", "retraso_llegada", "retraso_clima", "retraso_nas",
                       "retraso_aerolinea", "retraso_aeronave_tardia", "retraso_seguridad"]
MONTHLY_COLUMNS = ["fecha", "codigo_aeropuerto", "codigo_aerolinea", "aeropuerto", "aerolinea",
                   "vuelos_llegados", "vuelos_retraso_15min", "vuelos_desviados", "vuelos_cancelados",
                   "retrasos_clima", "retrasos_nas", "retrasos_aerolinea", "retrasos_aeronave_tardia",
                   "retrasos_seguridad", "total_retrasos", "retraso_promedio_llegada", "pct_vuelos_retraso_15min"]
SAMPLE_COLUMNS = ["id_vuelo", "codigo_aeropuerto_origen", "codigo_aeropuerto_destino", "aerolinea",
                  "fecha_vuelo", "salida_programada", "salida_real", "llegada_programada", "llegada_real",
                  "retraso_salida", "retraso_llegada", "causa_retraso"]
STATION_COLUMNS = ["estacion_m", "fecha_medicion", "nombre_estacion_m", "lat", "lon", "elev",
                   "ajuste_barometrico", "temp_punto_rocio", "temp_ambiente", "precipitacion",
                   "tipo_condicion_climatica", "cambio_presion_atmosferica", "tendencia_presion",
                   "humedad_relativa", "condiciones_cielo", "presion_nivel_mar", "visibilidad",
                   "temperatura_bulbo_humedo", "direccion_viento", "velocidad_rafaga_viento", "velocidad_viento"]

# Columns read from the delivered CSV files of each feed.
FILE_COLUMNS = {
    "flights": ["Airline_Name", "Origin_City", "Destination_City", "Diverted_Flag", "Cancelled_Flag", "Cancellation_Code",
                "Flight_Date", "Scheduled_Departure_Time", "Actual_Departure_Time", "Scheduled_Arrival_Time",
                "Actual_Arrival_Time", "Departure_Delay_Minutes", "Arrival_Delay_Minutes", "Scheduled_Elapsed_Time_Minutes",
                "Actual_Elapsed_Time_Minutes", "Weather_Delay_HH_MM", "NAS_Delay_HH_MM", "Carrier_Delay_HH_MM",
                "Late_Aircraft_Delay_HH_MM", "Security_Delay_HH_MM"],
    "monthly": ["year", "month", "airport", "airport_name", "carrier", "carrier_name", "arr_flights", "arr_del15",
                "arr_diverted", "arr_cancelled", "weather_delay", "nas_delay", "carrier_delay", "late_aircraft_delay",
                "security_delay", "arr_delay", "avg_arr_delay_min", "pct_arr_del15"],
    "samples": ["flight_id", "origin_airport", "dest_airport", "airline", "flight_date", "scheduled_departure",
                "actual_departure", "scheduled_arrival", "actual_arrival", "departure_delay_min", "arrival_delay_min",
                "delay_cause"],
    "stations": ["STATION", "DATE", "NAME", "LATITUDE", "LONGITUDE", "ELEVATION", "HourlyAltimeterSetting",
                 "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyPresentWeatherType",
                 "HourlyPressureChange", "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
                 "HourlySeaLevelPressure", "HourlyVisibility", "HourlyWetBulbTemperature", "HourlyWindDirection",
                 "HourlyWindGustSpeed", "HourlyWindSpeed"],
}
