"""Warnings of weather delays: the trained model applied to each airport's live weather as it comes in.

The model knows daily weather in the units of the station history. Live observations are summed up to the same figures
for the day so far, and each micro-batch scores the airport days that it changed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable, latest_by_key
from tarmac.plans import feeds
from tarmac.plans.model import NUMERIC_FEATURES, train_and_score, weather_delay_training_sets, with_doubles
from tarmac.session import new_location
from tarmac.sources.messages import stored_messages
from tarmac.sources.tables import read_table
from tarmac.streaming.revisions import RevisedSums
from tarmac.streaming.unified import DAY, live_days, live_weather_sums
from tarmac.streaming.upserts import drain

FEATURES = [c for c in NUMERIC_FEATURES if c != "month"]


def delay_risk(model: PipelineModel, days: DataFrame) -> DataFrame:
    """The chance that a flight leaving an airport on a day is delayed by its weather; missing values count as average."""
    rows = with_doubles(days.select(*DAY, F.col("airport_code").alias("codigo_aeropuerto_origen"), F.month("date").alias("month"), *FEATURES))
    return model.transform(rows).select(*DAY, *FEATURES, F.get(vector_to_array("probability"), 1).alias("delay_probability"))


def run_forecast(messages: DataFrame, model: PipelineModel, sums: RevisedSums, forecast: KeyedTable, checkpoint: str, trigger: dict) -> None:
    """Stream weather messages into ``sums`` and the risks of the days they change into ``forecast``."""
    spec = feeds.WEATHER

    def store(batch: DataFrame, number: int) -> None:
        load = f"b{number:012d}"
        sums.apply(batch, load)
        changed = batch.sparkSession.read.parquet(f"{sums.path}/load={load}").select(*DAY)
        risks = delay_risk(model, live_days(sums).join(changed, DAY, "left_semi"))
        forecast.upsert(risks.withColumn("batch", F.lit(number).cast("long")), load, only_winners=False)

    query = (spec.typer(messages).where(spec.storable()).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow"):
        drain(query)


def live_delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's chance of weather delays on the latest day with live weather, with the weather it follows from."""
    path = new_location(spark, "delay_forecast")
    train_and_score(spark, weather_delay_training_sets(spark, root), f"{path}/model")
    forecast = KeyedTable(spark, f"{path}/forecast", DAY, ["batch"])
    run_forecast(stored_messages(spark, root, "weather_messages"), PipelineModel.load(f"{path}/model"),
                 live_weather_sums(spark, path, read_table(spark, root, "airports")), forecast, f"{path}/checkpoint", {"availableNow": True})
    return latest_by_key(forecast.read(), ["airport_code"], ["date"])
