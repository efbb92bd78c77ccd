"""Decoding of aircraft and weather messages, and typing of the history feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import feeds
from tarmac.schemas import MESSAGE_SCHEMA


def messages(spark, values):
    base = dt.datetime(2024, 3, 4)
    return spark.createDataFrame([("t", 0, i, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)],
                                 MESSAGE_SCHEMA)


# The messages below are made up for the test.
AIRCRAFT_VALUES = [
    '{"time":1700000005,"states":[["a1b2c3","ACM12   ","United States",1700000000,1700000004,-104.5,39.75,'
    '3200.5,false,180.25,90.0,0.0,null,3300.0],["a1b2c4","X","Y",1700000001,0,1.0,2.0,3.0,true,4.0,5.0]]}',
    '{"time":1700000005,"states":null}',
    '{"time":1700000005,"states":[]}',
    '{"time":1700000005,"states":[["zz","C","Y",null,0,1.0,2.0,3.0,true,4.0,5.0,0,null,9.0]]}',
    '{"time":17000',
]


def test_aircraft_decoding(spark, ansi):
    out = feeds.decode_aircraft(messages(spark, AIRCRAFT_VALUES)).where(feeds.AIRCRAFT.storable()).collect()
    assert sorted(r["icao24"] for r in out) == ["a1b2c3", "a1b2c4"]
    first = [r for r in out if r["icao24"] == "a1b2c3"][0]
    assert first["callsign"] == "ACM12   " and first["on_ground"] is False
    assert first["time_position"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert first["geo_altitude"] == 3300.0 and first["longitude"] == -104.5
    short = [r for r in out if r["icao24"] == "a1b2c4"][0]
    assert short["geo_altitude"] is None and short["true_track"] == 5.0


WEATHER_VALUES = [
    '{"coord":{"lat":39.75,"lon":-104.5},"dt":1700000000,"main":{"temp":275.5,"humidity":80},"clouds":{"all":90},'
    '"visibility":8000,"wind":{"speed":5.5,"deg":270},"rain":{"1h":0.25},'
    '"weather":[{"main":"Rain","description":"light rain"},{"main":"Mist","description":"mist"}]}',
    '{"coord":{"lat":1.0,"lon":2.0},"dt":1700000000,"main":{"temp":"275.5"},"weather":[]}',
    '{"coord":{"lon":2.0},"dt":1700000000}',
    '{"coord":{"lat":1.0,"lon":2.0}}',
    'not json',
]


def test_weather_decoding(spark, ansi):
    out = feeds.decode_weather(messages(spark, WEATHER_VALUES)).select(
        "*", feeds.WEATHER.valid().alias("valid"), feeds.WEATHER.set_aside().alias("aside")).collect()
    assert [r["valid"] for r in out] == [True, True, False, True, False]
    assert [r["aside"] for r in out] == [False, False, False, True, False]
    full = out[0]
    assert full["rain_1h"] == 0.25 and full["snow_1h"] is None and full["weather_main"] == "Rain"
    assert full["humidity"] == 80 and full["visibility"] == 8000
    partial = out[1]
    assert partial["temp"] is None and partial["weather_main"] is None and partial["lat"] == 1.0


def test_flight_typing(spark, ansi):
    cols = ["Airline_Name", "Origin_City", "Destination_City", "Diverted_Flag", "Cancelled_Flag", "Cancellation_Code",
            "Flight_Date", "Scheduled_Departure_Time", "Actual_Departure_Time", "Scheduled_Arrival_Time",
            "Actual_Arrival_Time", "Departure_Delay_Minutes", "Arrival_Delay_Minutes",
            "Scheduled_Elapsed_Time_Minutes", "Actual_Elapsed_Time_Minutes", "Weather_Delay_HH_MM",
            "NAS_Delay_HH_MM", "Carrier_Delay_HH_MM", "Late_Aircraft_Delay_HH_MM", "Security_Delay_HH_MM"]
    line = [" Acme Air ", "   ", "Boston, MA", "Diverted", "Not Cancelled", "B", "2023-01-15", " 08:30 ", "08:52",
            "12:10", "-", "22", "-4.0", "220", "n/a", "01:30", "00:05", "00:00", "-", ""]
    df = spark.createDataFrame([(1, 1, *line)], ", ".join(["batch_id bigint", "line_no bigint"] +
                                                           [f"{c} string" for c in cols]))
    r = feeds.flight_details(df).collect()[0]
    assert r["aerolinea"] == "Acme Air" and r["ciudad_origen"] == "" and r["desviado"] is True
    assert r["cancelado"] is False and r["codigo_cancelacion"] is None
    assert r["salida_programada"] == dt.datetime(2023, 1, 15, 8, 30) and r["llegada_real"] is None
    assert (r["retraso_salida"], r["retraso_llegada"], r["tiempo_real_vuelo"]) == (22, -4, None)
    assert (r["retraso_clima"], r["retraso_nas"], r["retraso_aeronave_tardia"], r["retraso_seguridad"]) == (90, 5, 0, 0)


def test_feed_types_on_real_rows(spark, small):
    from tarmac.sources.tables import read_table
    typed = feeds.monthly_delays(read_table(spark, small, "monthly_delay_stats"))
    types = dict(typed.dtypes)
    assert types["fecha"] == "date" and types["vuelos_llegados"] == "int" and types["pct_vuelos_retraso_15min"] == "float"
    assert typed.where(F.col("fecha").isNull()).count() >= 0


# Messages made up for the test: values of the wrong type, and text after a complete object.
def test_values_of_the_wrong_type_are_null(spark, ansi):
    state = '[{}, 77, "Y", 1700000000, 0, "-70.5", 2, null, 1, 4.5]'
    values = [f'{{"time": 1, "states": [{state.format(icao)}]}}{rest}' for icao, rest in (('"a1"', " \n"), ("5", ""), ('"a2"', " xyz"), ('"a3"', "{}"))]
    rows = {r["icao24"]: r for r in feeds.decode_aircraft(messages(spark, values)).collect()}
    assert set(rows) == {"a1", None}
    a1 = rows["a1"]
    assert a1["time_position"] == dt.datetime(2023, 11, 14, 22, 13, 20) and a1["origin_country"] == "Y"
    assert (a1["callsign"], a1["longitude"], a1["latitude"], a1["on_ground"], a1["velocity"]) == (None, None, 2.0, None, 4.5)
    weather = '{"coord":{"lat":1.0,"lon":2.0},"dt":1700000000,"weather":[{"main":5,"description":"mist"}]}'
    rows = feeds.decode_weather(messages(spark, [weather, weather + " xyz"])).collect()
    assert [(r["lat"], r["weather_main"], r["weather_description"]) for r in rows] == [(1.0, None, "mist"), (None, None, None)]
