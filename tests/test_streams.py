"""Streams: equal to batch, safe to restart, bounded write retries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.plans import feeds
from tarmac.plans.warehouse import keyed_rows
from tarmac.session import new_location
from tarmac.sources.messages import message_stream_from_files
from tarmac.sources.tables import read_table
from tarmac.streaming import feeds as stream_feeds
from tarmac.streaming.upserts import keyed_writer


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("spec,table", [(feeds.AIRCRAFT, "aircraft_messages"), (feeds.WEATHER, "weather_messages")])
def test_stream_equals_batch(spark, small, spec, table):
    stream = stream_feeds.aircraft_stream if spec is feeds.AIRCRAFT else stream_feeds.weather_stream
    assert same(stream(spark, small), keyed_rows(read_table(spark, small, table), spec))


def test_restart_adds_no_duplicates(spark, small):
    msgs = read_table(spark, small, "weather_messages")
    median = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    source = new_location(spark, "src")
    msgs.where(F.col("offset") <= median).write.parquet(f"{source}/r1")
    table = stream_feeds.keyed_stream_table(spark, feeds.WEATHER, new_location(spark, "t"))
    ckpt = new_location(spark, "ckpt")

    def run():
        sdf = message_stream_from_files(spark, f"{source}/*", pattern="*.parquet")
        stream_feeds.run_feed_stream(spark, sdf, feeds.WEATHER, table, ckpt, stream_feeds.BACKLOG_TRIGGER)

    run()
    # The second round repeats part of the first, as a redelivery would.
    msgs.where(F.col("offset") >= median - 3).write.parquet(f"{source}/r2")
    run()
    got = table.read()
    assert got.count() == got.select(*feeds.WEATHER.key).distinct().count()
    assert same(got, keyed_rows(msgs, feeds.WEATHER))


class FlakyWriter:
    """Fails the first ``n`` attempts of each batch."""

    def __init__(self, inner, n):
        self.inner, self.n, self.calls = inner, n, {}

    def __call__(self, rows, batch_id):
        self.calls[batch_id] = self.calls.get(batch_id, 0) + 1
        if self.calls[batch_id] <= self.n:
            raise OSError("sink unavailable")
        self.inner(rows, batch_id)


@pytest.mark.parametrize("failures,ok", [(2, True), (5, False)])
def test_bounded_retries(spark, small, failures, ok):
    table = stream_feeds.keyed_stream_table(spark, feeds.AIRCRAFT, new_location(spark, "t"))
    writer = FlakyWriter(keyed_writer(table), failures)
    sdf = message_stream_from_files(spark, small, pattern="aircraft_messages.parquet")
    def run():
        stream_feeds.run_feed_stream(spark, sdf, feeds.AIRCRAFT, table, new_location(spark, "ckpt"),
                                     stream_feeds.BACKLOG_TRIGGER, writer=writer, wait_s=0.01)
    if ok:
        run()
        assert set(writer.calls.values()) == {failures + 1}
        assert same(table.read(), keyed_rows(read_table(spark, small, "aircraft_messages"), feeds.AIRCRAFT))
    else:
        with pytest.raises(Exception):
            run()
        assert max(writer.calls.values()) == 5
        assert not table.has_loads()


def test_window_state_survives_restart(spark, small):
    from tarmac.plans.live import weather_window_means_frame
    from tarmac.streaming import live as stream_live

    msgs = read_table(spark, small, "weather_messages")
    median = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    source = new_location(spark, "src")
    msgs.where(F.col("offset") <= median).write.parquet(f"{source}/r1")
    table = stream_live.window_table(spark, new_location(spark, "windows"))
    ckpt = new_location(spark, "ckpt")

    def run():
        sdf = message_stream_from_files(spark, f"{source}/*", pattern="*.parquet")
        stream_live.run_weather_windows(spark, sdf, table, ckpt)

    run()
    # The second round repeats part of the first, as a redelivery would.
    msgs.where(F.col("offset") >= median - 3).write.parquet(f"{source}/r2")
    run()
    assert same(table.read(), weather_window_means_frame(keyed_rows(msgs, feeds.WEATHER)))


def test_long_running_trigger(spark, small):
    table = stream_feeds.keyed_stream_table(spark, feeds.WEATHER, new_location(spark, "t"))
    sdf = message_stream_from_files(spark, small, pattern="weather_messages.parquet")
    stream_feeds.run_feed_stream(spark, sdf, feeds.WEATHER, table, new_location(spark, "ckpt"),
                                 {"processingTime": "1 second"}, name="weather_live_test", until_drained=False)
    query = [q for q in spark.streams.active if q.name == "weather_live_test"][0]
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert same(table.read(), keyed_rows(read_table(spark, small, "weather_messages"), feeds.WEATHER))


@pytest.mark.parametrize("trigger", [stream_feeds.BACKLOG_TRIGGER, stream_feeds.AIRCRAFT_TRIGGER])
def test_feed_without_messages_gives_an_empty_table(spark, small, trigger):
    source = new_location(spark, "src")
    read_table(spark, small, "aircraft_messages").limit(0).write.parquet(source)
    before = {q.id for q in spark.streams.active}
    got = stream_feeds.feed_stream(message_stream_from_files(spark, source), feeds.AIRCRAFT, trigger)
    try:
        assert got.columns == feeds.AIRCRAFT.columns and got.isEmpty()
    finally:
        for query in spark.streams.active:
            if query.id not in before:
                query.stop()
