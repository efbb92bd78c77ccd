"""Reading the stored raw feeds and reference tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reads go
through the Parquet scan so column pruning and filter push-down reach the
files. ``spark.sql.files.maxPartitionBytes`` sets how finely a scan is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``name`` below ``root`` as a stream, from its start. It may be one file or a folder of files.

    Without ``schema`` the columns are those of the stored table.
    """
    # A stream takes a single file only by a pattern; this one stands for the table's name alone.
    return spark.readStream.schema(schema or read_table(spark, root, name).schema).parquet(table_path(root, f"{{{name}}}"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """A few rows for inspection; with ``order_by``, the first ``n`` in that order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
