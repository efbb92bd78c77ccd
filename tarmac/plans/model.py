"""Weather-delay training sets and classifier.

Sampled flights are joined to their origin airport's daily weather; the
label is a weather-caused delay of more than 15 minutes, and flights are
split by date into train and test sets. The classifier is an MLlib pipeline
(mean imputation so NULL features keep their rows, one-hot origin codes,
gradient-boosted trees) trained on the train set only and scored on every
test flight; the fitted model and its test area under the ROC curve are
saved in the shared folder.

Flights of one airport and day have the same weather, so the trees learn from
one weighted row for all flights alike, dealt to tasks of bounded size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.weather import FLIGHT_WEATHER_ENRICHMENT_SQL, flight_weather_enrichment
from tarmac.session import new_location

# Flights on or after this date form the test set.
SPLIT_DATE = "2023-07-01"
NUMERIC_FEATURES = ["temperature_c", "wind_speed_kt", "visibility_km", "precip_mm", "storm_flag", "month"]
TRAINING_COLUMNS = ["id_vuelo", "split", "label", "fecha_vuelo", "codigo_aeropuerto_origen", "month",
                    "temperature_c", "wind_speed_kt", "visibility_km", "precip_mm", "storm_flag"]
# Rows that one task of the tree learning keeps: each has a value for every origin airport, so they are wide.
TASK_ROWS = 20_000


def training_rows(enriched: DataFrame) -> DataFrame:
    """Labelled, split rows from enriched flights with a delay, a date and a temperature."""
    e = enriched.where(F.col("retraso_llegada").isNotNull() & F.col("fecha_vuelo").isNotNull()
                       & F.col("temperature_c").isNotNull())
    label = ((F.col("retraso_llegada") > 15) & F.coalesce(F.col("causa_retraso") == "WEATHER", F.lit(False)))
    return e.select(
        "id_vuelo",
        F.when(F.col("fecha_vuelo") < F.lit(SPLIT_DATE).cast("date"), F.lit("train")).otherwise(F.lit("test"))
        .alias("split"),
        label.cast("int").alias("label"), "fecha_vuelo", "codigo_aeropuerto_origen",
        F.month("fecha_vuelo").alias("month"), "temperature_c", "wind_speed_kt", "visibility_km",
        "precip_mm", "storm_flag")


def weather_delay_training_sets(spark: SparkSession, root: str) -> DataFrame:
    """Write the train and test tables (one partitioned write) and return both."""
    path = new_location(spark, "weather_delay_training")
    training_rows(flight_weather_enrichment(spark, root)).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*TRAINING_COLUMNS)


def feature_pipeline() -> Pipeline:
    doubles = [f"{c}_d" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=doubles, outputCols=[f"{c}_i" for c in doubles], strategy="mean"),
        StringIndexer(inputCol="codigo_aeropuerto_origen", outputCol="_origin_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="_origin_idx", outputCol="_origin_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_i" for c in doubles] + ["_origin_vec"], outputCol="features",
                        handleInvalid="keep"),
    ])


def with_doubles(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC_FEATURES])


def counted_flights(flights: DataFrame) -> DataFrame:
    """One row for all flights with the same features and label, and their number as ``flights``."""
    return flights.groupBy(*[f"{c}_d" for c in NUMERIC_FEATURES], "codigo_aeropuerto_origen", "label").agg(
        F.count("*").cast("double").alias("flights"))


def in_tasks(rows: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """``rows`` dealt evenly to so many tasks that each has about ``most`` rows at most."""
    return rows.repartition(max(1, -(-rows.count() // most)))


def fit_delay_model(flights: DataFrame) -> PipelineModel:
    """Fit the features and the trees on ``flights``."""
    features = feature_pipeline().fit(flights)
    counted = counted_flights(flights).persist()
    try:
        trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="flights", maxIter=20, maxDepth=4, seed=7)
        return PipelineModel([*features.stages, trees.fit(features.transform(in_tasks(counted)))])
    finally:
        counted.unpersist()


def train_and_score(spark: SparkSession, rows: DataFrame, model_path: str) -> tuple[DataFrame, float | None]:
    """Fit on the train rows, save the model, and score the test rows.

    Returns the scored test rows (id, label, probability) and the test area
    under the ROC curve (None when the test set holds a single class).
    """
    rows = with_doubles(rows)
    model = fit_delay_model(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path)
    scored = model.transform(rows.where(F.col("split") == "test")).select(
        "id_vuelo", "label", F.get(vector_to_array("probability"), 1).alias("probability"))
    classes = scored.agg(F.count_distinct("label")).collect()[0][0]
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                            metricName="areaUnderROC").evaluate(scored)
    spark.createDataFrame([(auc,)], "test_auc double").write.mode("overwrite").parquet(model_path + "_metrics")
    return scored, auc


def weather_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the train split and return every test flight with its predicted probability."""
    rows = weather_delay_training_sets(spark, root)
    scored, _ = train_and_score(spark, rows, new_location(spark, "weather_delay_model"))
    return scored


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

WEATHER_DELAY_TRAINING_SETS_SQL = (
    f"SELECT id_vuelo, CASE WHEN fecha_vuelo < DATE '{SPLIT_DATE}' THEN 'train' ELSE 'test' END AS split, "
    "CAST(retraso_llegada > 15 AND coalesce(causa_retraso = 'WEATHER', false) AS INTEGER) AS label, fecha_vuelo, "
    "codigo_aeropuerto_origen, month(fecha_vuelo) AS month, temperature_c, wind_speed_kt, visibility_km, precip_mm, "
    f"storm_flag FROM ({FLIGHT_WEATHER_ENRICHMENT_SQL}) WHERE retraso_llegada IS NOT NULL AND fecha_vuelo IS NOT NULL "
    "AND temperature_c IS NOT NULL"
)
