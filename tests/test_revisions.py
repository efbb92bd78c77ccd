"""Live figures that follow corrections: rows in any order and any split into micro-batches give the same result."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data
from tarmac.plans import feeds, live
from tarmac.plans.warehouse import keyed_rows
from tarmac.session import new_location
from tarmac.sources.tables import read_table
from tarmac.plans.weather import daily_airport_weather, station_airports
from tarmac.streaming import departures, flight_weather, unified
from tarmac.streaming import live as live_jobs


def in_files(table, files: int, seed: int):
    """The table's rows as a stream that brings one file of randomly chosen rows in each micro-batch."""
    spark = table.sparkSession
    path = new_location(spark, "shuffled")
    table.orderBy(F.rand(seed)).repartition(files).write.parquet(path)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(path)


def by_hand(flights) -> dict:
    """Per airport and hour: departed, waiting, mean estimated delay and significant delays."""
    found = defaultdict(lambda: [0, 0, 0.0, 0])
    for f in flights:
        planned, real = f["salida_programada"], f["salida_real"]
        if None in (f["codigo_aeropuerto_origen"], planned, real) or not timedelta(hours=-2) <= real - planned <= timedelta(days=1):
            continue
        hour, last = (t.replace(minute=0, second=0) for t in (min(planned, real), real))
        while hour <= last:
            delay = ((real if hour == last else hour + timedelta(hours=1)) - planned).total_seconds() / 60
            cell = found[f["codigo_aeropuerto_origen"], hour]
            cell[hour != last] += 1
            cell[2] += delay
            cell[3] += delay > 15
            hour += timedelta(hours=1)
    return {k: (d, w, pytest.approx(total / (d + w)), s) for k, (d, w, total, s) in found.items()}


def test_departure_delays(spark, small):
    raw = read_table(spark, small, "flight_samples")
    expected = by_hand(keyed_rows(raw, feeds.SAMPLES).collect())
    assert {tuple(r)[:2]: tuple(r)[2:] for r in departures.live_departure_delays(spark, small).collect()} == expected
    sums = departures.departure_sums(spark, new_location(spark, "departures"))
    departures.run_departures(in_files(raw, 3, 5), sums, new_location(spark, "checkpoint"), {"availableNow": True})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in departures.estimated_delays(sums.read()).collect()} == expected


def test_corrections_take_back_what_was_counted(spark):
    def flight(key, origin, planned, real, line):
        return key, origin, planned, real, 1, line

    schema = "id_vuelo string, codigo_aeropuerto_origen string, salida_programada timestamp, salida_real timestamp, batch_id long, line_no long"
    day = datetime(2023, 5, 1)
    sums = departures.departure_sums(spark, new_location(spark, "departures"))
    first = spark.createDataFrame([flight("F1", "AAA", day, day + timedelta(hours=3), 1), flight("F2", "BBB", day, day, 2)], schema)
    second = spark.createDataFrame([flight("F1", "AAA", day, day + timedelta(minutes=5), 9), flight("F2", None, day, day, 8), flight("F2", "CCC", day, day, 1)], schema)
    sums.apply(first, "1")
    assert sums.read().count() == 5
    for _ in range(2):  # A repeated batch changes nothing.
        sums.apply(second, "2")
        assert [tuple(r) for r in sums.read().collect()] == [("AAA", day, 1, 1, 300, 0)]


def test_unified_log(spark, small):
    flights = (keyed_rows(read_table(spark, small, "flight_samples"), feeds.SAMPLES)
               .where("codigo_aeropuerto_origen is not null and fecha_vuelo is not null")
               .groupBy(F.col("codigo_aeropuerto_origen").alias("airport_code"), F.col("fecha_vuelo").alias("date"))
               .agg(F.count("*").alias("flights"), F.count_if(F.col("retraso_llegada") > 15).alias("delayed"), F.avg("retraso_llegada").alias("mean_arrival_delay")))
    weather = live.serving_view(daily_airport_weather(spark, small), live.live_daily_weather(live.weather_table(spark, small), read_table(spark, small, "airports")))
    expected = flights.join(weather.drop("source"), ["airport_code", "date"], "full").fillna(0, ["flights", "delayed"])
    expected = {tuple(r)[:2]: [pytest.approx(v) for v in tuple(r)[2:]] for r in expected.collect()}

    def found(df):
        return {tuple(r)[:2]: list(r)[2:] for r in df.collect()}

    assert found(unified.unified_log_kpis(spark, small)) == expected
    # Two micro-batches of rows in any order.
    sums = unified.unified_sums(spark, new_location(spark, "unified"), station_airports(spark, small), read_table(spark, small, "airports"))
    logs = [in_files(read_table(spark, small, name), 2, seed) for seed, name in enumerate(("flight_samples", "station_readings", "weather_messages"))]
    assert unified.daily_figures(sums).count() == 0
    unified.run_unified(*logs, sums, new_location(spark, "checkpoint"), {"availableNow": True})
    assert found(unified.daily_figures(sums)) == expected


def test_flight_weather_join_follows_both_streams(spark):
    # The smallest tables have no aircraft near an airport with live weather.
    small = data("sf0.01")
    airports = read_table(spark, small, "airports")
    tables = flight_weather.FlightWeather(spark, new_location(spark, "flight_weather"), airports)
    logs = [in_files(read_table(spark, small, f"{name}_messages"), 3, 7) for name in ("aircraft", "weather")]
    flight_weather.run_flight_weather(*logs, tables, new_location(spark, "checkpoint"), {"availableNow": True})
    joined = live.live_flight_weather_frame(live.aircraft_table(spark, small), live.weather_table(spark, small), airports)
    risks = live.airport_risk_frame(joined)
    assert joined.count() > 0
    for found, expected in ((tables.rows(), joined), (tables.risks(), risks)):
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_takeoffs_follow_late_positions(spark):
    small = data("sf0.01")
    airports = read_table(spark, small, "airports")
    found = live_jobs.TakeOffs(spark, new_location(spark, "takeoffs"), airports)
    live_jobs.run_takeoffs(in_files(read_table(spark, small, "aircraft_messages"), 3, 3), found, new_location(spark, "checkpoint"), {"availableNow": True})
    expected = live.ground_movements_frame(live.aircraft_table(spark, small), airports)
    assert expected.count() > 0
    assert found.read().exceptAll(expected).count() == 0 and expected.exceptAll(found.read()).count() == 0


def test_metrics_and_windows_in_rounds(spark, small):
    feeds_read = [in_files(read_table(spark, small, f"{name}_messages"), 3, 4) for name in ("aircraft", "weather")]
    path = new_location(spark, "metrics")
    per_message = live_jobs.aircraft_message_metrics(feeds_read[0]).unionByName(live_jobs.weather_message_metrics(feeds_read[1]))
    live_jobs.run_metrics(per_message, path, new_location(spark, "checkpoint"), {"availableNow": True})
    expected = {tuple(r)[:2]: [pytest.approx(v) for v in tuple(r)[2:]] for r in live_jobs.stream_metrics(spark, small).collect()}
    assert {tuple(r)[:2]: list(r)[2:] for r in live_jobs.stored_metrics(spark, path).collect()} == expected

    windows = live_jobs.window_table(spark, new_location(spark, "windows"))
    live_jobs.run_weather_windows(spark, feeds_read[1], windows, new_location(spark, "checkpoint"))
    expected = {tuple(r)[:3]: [pytest.approx(v) for v in tuple(r)[3:]] for r in live.weather_window_means_frame(live.weather_table(spark, small)).collect()}
    assert {tuple(r)[:3]: list(r)[3:] for r in windows.read().collect()} == expected
