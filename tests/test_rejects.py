"""Live messages that can't be stored: reasons, and counts that agree with the metrics."""

from __future__ import annotations

from datetime import datetime

from conftest import data
from pyspark.sql import functions as F

from tarmac.plans import feeds
from tarmac.streaming import rejects
from tarmac.streaming.live import stream_metrics

# Deliberately broken values, made up for the test.
AIRCRAFT = ['{"states":[["a",null,null,5],5,{"a":1},null,["b"],[7,null,null,5],["c",null,null,"5"]]}', '{"states":5}', '{"states":[]}', "[1]", "5", '{"states":[]} x', '{"states":[[', ""]
WEATHER = ['{"coord":{"lat":1,"lon":2},"dt":3}', '{"coord":{"lat":1,"lon":"2"},"dt":3}', '{"coord":{"lat":1,"lon":2}}', '{"dt":3}', "[]", '{"coord"']


def messages(spark, values):
    return spark.createDataFrame([("t", 0, i, datetime(2024, 1, 1), v) for i, v in enumerate(values)], "topic string, partition int, offset long, msg_time timestamp, value string")


def test_reasons(spark):
    found = {(r["offset"], r["position"]): r["reason"] for r in rejects.rejected_aircraft(messages(spark, AIRCRAFT)).collect()}
    assert found == {(0, 1): "no_icao24", (0, 2): "no_icao24", (0, 3): "no_icao24", (0, 4): "no_time_position", (0, 5): "no_icao24", (0, 6): "no_time_position",
                     (1, None): "no_states", (2, None): "no_states", (3, None): "no_states", (4, None): "no_states",
                     (5, None): "bad_json", (6, None): "bad_json", (7, None): "bad_json"}
    stored = feeds.decode_aircraft(messages(spark, AIRCRAFT)).where(feeds.AIRCRAFT.storable()).collect()
    assert [r["icao24"] for r in stored] == ["a"]
    found = {r["offset"]: r["reason"] for r in rejects.rejected_weather(messages(spark, WEATHER)).collect()}
    assert found == {1: "no_lon", 2: "no_dt", 3: "no_lat", 4: "no_lat", 5: "bad_json"}


def test_as_many_as_the_metrics_count(spark):
    root = data("sf0.01")
    found = {r["feed"]: r["count"] for r in rejects.rejected_messages(spark, root).groupBy("feed").count().collect()}
    counted = stream_metrics(spark, root).groupBy("topic").agg(F.sum("rows_rejected").alias("n")).collect()
    assert sorted(found.values()) == sorted(r["n"] for r in counted if r["n"])
