"""Publishing warehouse facts and live KPIs to downstream stores.

``publish`` writes a DataFrame through any Spark data source: ``jdbc`` for a
SQL database, ``kafka`` for a topic (rows become JSON values keyed by a
column), or a file format for a document store's bulk loader. Connection
details come from the caller; the registered job publishes to files in the
shared folder in the formats those stores load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.warehouse import fact_flight_delays_frame, monthly_table
from tarmac.session import new_location
from tarmac.streaming.flight_weather import live_airport_risk


def as_messages(df: DataFrame, key: str) -> DataFrame:
    """Rows as topic records: ``key`` as text and the whole row as a JSON ``value``."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def publish(df: DataFrame, fmt: str, options: dict | None = None, path: str | None = None,
            mode: str = "append") -> None:
    """Write ``df`` with data source ``fmt`` (``jdbc``, ``kafka``, ``json``, ``parquet`` ...)."""
    w = df.write.format(fmt).mode(mode)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path) if path else w.save()


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly fact as documents and live airport risk rows as topic records.

    Returns one row per target with its format and the rows published.
    """
    fact = fact_flight_delays_frame(monthly_table(spark, root))
    risk = live_airport_risk(spark, root)
    targets = [("fact_flight_delays", "json", fact), ("airport_risk_messages", "parquet", as_messages(risk, "airport_code"))]
    out = []
    for name, fmt, df in targets:
        path = new_location(spark, f"publish_{name}")
        publish(df, fmt, path=path, mode="errorifexists")
        out.append((name, fmt, spark.read.format(fmt).load(path).count()))
    return spark.createDataFrame(out, "target string, format string, rows bigint")
