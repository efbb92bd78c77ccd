"""Physical plans: typing needs no shuffle, and no batch query runs a Python UDF."""

from __future__ import annotations

import pytest

from conftest import data
from tarmac.plans import feeds, flights, live, warehouse, weather
from tarmac.sources.tables import preview, read_table

TYPERS = [(feeds.FLIGHTS, "flight_records"), (feeds.MONTHLY, "monthly_delay_stats"),
          (feeds.SAMPLES, "flight_samples"), (feeds.STATIONS, "station_readings"),
          (feeds.AIRCRAFT, "aircraft_messages"), (feeds.WEATHER, "weather_messages")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec,table", TYPERS, ids=[t for _, t in TYPERS])
def test_typing_has_no_exchange(spark, spec, table):
    raw = read_table(spark, data("sf0.001"), table)
    plan = plan_text(spec.typer(raw).where(spec.valid()))
    assert "Exchange" not in plan and "EvalPython" not in plan


QUERIES = [warehouse.fact_flight_delays_frame, flights.delay_distribution, flights.monthly_from_flights,
           weather.daily_airport_weather, live.aircraft_tracks, live.aircraft_near_airports,
           warehouse.route_analysis]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf_in_batch_plans(spark, query):
    root = data("sf0.001")
    df = query(warehouse.monthly_table(spark, root)) if query is warehouse.fact_flight_delays_frame \
        else query(spark, root)
    assert "EvalPython" not in plan_text(df)


def test_preview(spark):
    assert [r["id"] for r in preview(spark.range(100), 3, ["id"]).collect()] == [0, 1, 2]
    assert preview(spark.range(100), 5).count() == 5
