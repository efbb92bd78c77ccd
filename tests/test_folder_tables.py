"""Live jobs over tables that are stored as folders of several files."""

from __future__ import annotations

import pytest

from conftest import data
from tarmac.plans import publish
from tarmac.session import new_location
from tarmac.sources.messages import stored_messages
from tarmac.streaming import departures, feeds, flight_weather, forecast, live, rejects
from tarmac.streaming.upserts import drain

TABLES = ["airports", "aircraft_messages", "weather_messages", "flight_samples", "station_readings", "weather_stations", "monthly_delay_stats"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        spark.read.parquet(f"{data('sf0.01')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [
    departures.live_departure_delays,
    feeds.aircraft_stream,
    flight_weather.live_airport_risk,
    live.ground_movements,
    forecast.live_delay_forecast,
    flight_weather.live_flight_weather_join,
    publish.publish_kpis,
    rejects.rejected_messages,
    live.stream_metrics,
    live.weather_window_means,
], ids=lambda job: job.__name__)
def test_job_finds_rows_in_folders(spark, folders, job):
    assert not job(spark, folders).isEmpty()


def test_stream_reads_every_file(spark, folders):
    table = new_location(spark, "messages")
    query = (stored_messages(spark, folders, "weather_messages").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{table}_checkpoint").start(table, format="parquet"))
    drain(query)
    assert spark.read.parquet(table).count() == spark.read.parquet(f"{folders}/weather_messages.parquet").count() > 0
