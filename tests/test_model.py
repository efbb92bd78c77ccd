"""The weather-delay classifier beats the airport base rate on held-out flights."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data
from tarmac.operators.keyed import KeyedTable
from tarmac.plans import live, model
from tarmac.session import new_location
from tarmac.sources.tables import read_table
from tarmac.streaming.forecast import delay_risk, run_forecast
from tarmac.streaming.unified import live_weather_sums


def test_held_out_auc(spark):
    rows = model.weather_delay_training_sets(spark, data("sf0.1"))
    scored, auc = model.train_and_score(spark, rows, new_location(spark, "model"))
    test_rows = rows.where("split = 'test'")
    assert scored.count() == test_rows.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    rate = rows.where("split = 'train'").groupBy("codigo_aeropuerto_origen").agg(F.avg("label").alias("r"))
    base = test_rows.join(rate, "codigo_aeropuerto_origen", "left").select(
        "label", F.coalesce("r", F.lit(0.0)).alias("probability"))
    base_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(base)
    assert auc >= 0.60 and auc >= base_auc + 0.05


def test_flights_alike_are_learned_as_one_row_in_bounded_tasks(spark):
    days = [(float(t), origin, label) for t in range(30) for origin in ("AAA", None) for label in (0, 1)]
    flights = spark.createDataFrame(days * 5, "temperature_c double, codigo_aeropuerto_origen string, label int").withColumns(
        {c: F.lit(None).cast("double") for c in model.NUMERIC_FEATURES[1:]})
    counted = model.counted_flights(model.with_doubles(flights))
    assert [r["flights"] for r in counted.collect()] == [5.0] * len(days)
    sizes = [r["count"] for r in model.in_tasks(counted, 25).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(days) and max(sizes) <= 30


def test_live_weather_is_scored_as_the_history_is(spark, small):
    model.train_and_score(spark, model.weather_delay_training_sets(spark, data("sf0.01")), path := new_location(spark, "model"))
    trained, airports = PipelineModel.load(path), read_table(spark, small, "airports")
    forecast = KeyedTable(spark, new_location(spark, "forecast"), ["airport_code", "date"], ["batch"])
    sums = live_weather_sums(spark, new_location(spark, "sums"), airports)
    messages = read_table(spark, small, "weather_messages")
    messages.orderBy(F.rand(1)).repartition(2).write.parquet(source := new_location(spark, "source"))
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(source)
    run_forecast(stream, trained, sums, forecast, new_location(spark, "checkpoint"), {"availableNow": True})
    expected = delay_risk(trained, live.live_daily_weather(live.weather_table(spark, small), airports))
    assert expected.count() > 0

    def found(df):
        return {(r["airport_code"], r["date"]): r["delay_probability"] for r in df.collect()}

    assert found(forecast.read()) == pytest.approx(found(expected))
