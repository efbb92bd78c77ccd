"""Quality rules: a line fails exactly the rules it breaks; clean and quarantine split the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.quality import check
from tarmac.plans import feeds, quality
from tarmac.session import new_location

SAMPLE_COLUMNS = ["batch_id", "line_no", "flight_id", "origin_airport", "dest_airport", "airline", "flight_date",
                  "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                  "departure_delay_min", "arrival_delay_min", "delay_cause"]


def test_sample_rules(spark):
    good = [1, 1, "F1", "AAA", "BBB", "XX", "2023-01-01", "2023-01-01 08:00:00", "2023-01-01 08:05:00",
            "2023-01-01 10:00:00", "2023-01-01 10:02:00", "5", "2", "WEATHER"]
    rows = [
        good,
        [1, 2, "  ", *good[3:]],
        [1, 3, "F3", None, *good[4:]],
        [1, 4, "F4", *good[3:11], "5", "2000", "WEATHER"],
        [1, 5, "F5", *good[3:10], "2023-01-01 07:00:00", "5", "2", "WEATHER"],
        [1, 6, "F6", *good[3:13], "weather"],
        [1, 7, "F7", *good[3:7], "TBD", *good[8:]],
    ]
    df = spark.createDataFrame([tuple(r) for r in rows], ", ".join(
        f"{c} bigint" if c in ("batch_id", "line_no") else f"{c} string" for c in SAMPLE_COLUMNS))
    lines = feeds.flight_samples(df, keep_raw=True)
    path = new_location(spark, "q")
    report = {r["rule"]: r["lines_failed"] for r in check(spark, lines, quality.flight_rules(), path).collect()}
    assert report == {"id_present": 1, "required": 1, "delay_range": 1, "time_order": 1, "cause_known": 1,
                      "timestamps_parse": 1, "all": 6}
    stored = spark.read.parquet(path)
    assert stored.where("status = 'clean'").count() == 1
    failed = {r["line_no"]: list(r["failed_rules"]) for r in stored.where("status = 'quarantine'").collect()}
    assert failed[4] == ["delay_range"] and failed[7] == ["timestamps_parse"] and failed[5] == ["time_order"]


def test_weather_rules_count_every_line(spark, small):
    from tarmac.sources.tables import read_table
    raw = read_table(spark, small, "station_readings")
    lines = feeds.station_observations(raw, keep_raw=True)
    path = new_location(spark, "qw")
    report = {r["rule"]: r for r in check(spark, lines, quality.weather_rules(), path).collect()}
    assert report["all"]["lines_checked"] == raw.count()
    stored = spark.read.parquet(path)
    assert stored.count() == raw.count()
    assert stored.where(F.size("failed_rules") > 0).count() == report["all"]["lines_failed"]
