"""Message decoding checked against a plain-Python JSON decoder on the stored messages."""

from __future__ import annotations

from conftest import data
from pydecode import _key, expected_aircraft, expected_weather
from tarmac.plans import feeds
from tarmac.sources.tables import read_table


def test_weather_decoding_matches_python(spark):
    msgs = read_table(spark, data("sf0.01"), "weather_messages").orderBy("partition", "offset")
    values = [r["value"] for r in msgs.select("value", "partition", "offset").collect()]
    got = [tuple(r) for r in feeds.decode_weather(msgs).select(*feeds.WEATHER.columns).collect()]
    want = [expected_weather(v) or (None,) * 14 for v in values]
    assert sorted(map(_key, got), key=repr) == sorted(map(_key, want), key=repr)


def test_aircraft_decoding_matches_python(spark):
    msgs = read_table(spark, data("sf0.01"), "aircraft_messages")
    values = [r["value"] for r in msgs.select("value").collect()]
    got = [tuple(r) for r in feeds.decode_aircraft(msgs).select(*feeds.AIRCRAFT.columns).collect()]
    want = [row for v in values for row in expected_aircraft(v)]
    assert sorted(map(_key, got), key=repr) == sorted(map(_key, want), key=repr)
