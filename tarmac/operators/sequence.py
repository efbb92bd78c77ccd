"""Ordered operations per entity that stay balanced when one entity is huge.

A window partitioned by the entity alone puts all of an entity's rows in one
task. Here rows are windowed per (entity, time bucket) instead, and the
bucket boundaries are stitched with a small per-bucket summary (one row per
entity and bucket) that is itself windowed per entity. Results are exact:
the same as one window over the entity's whole ordered history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def day_bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def with_previous(df: DataFrame, entity: list[str], ts: str, carry: list[str],
                  bucket: Column | None = None, prev: str = "_prev") -> DataFrame:
    """Add ``prev``: a struct of ``ts`` and ``carry`` columns of the entity's previous row.

    The previous row is the one with the greatest ``ts`` below this row's,
    within the same entity; NULL for the entity's first row. ``ts`` values
    must be distinct within an entity.
    """
    fields = [ts] + [c for c in carry if c != ts]
    packed = F.struct(*[F.col(c) for c in fields])
    d = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(ts))
    inner = Window.partitionBy(*entity, BUCKET).orderBy(F.col(ts))
    d = d.withColumn(prev, F.lag(packed).over(inner))
    summary = d.groupBy(*entity, BUCKET).agg(F.max(packed).alias("_last"))
    outer = Window.partitionBy(*entity).orderBy(F.col(BUCKET))
    summary = summary.select(*entity, BUCKET, F.lag("_last").over(outer).alias("_before"))
    j = d.join(summary, [*entity, BUCKET], "left")
    return j.withColumn(prev, F.coalesce(F.col(prev), F.col("_before"))).drop("_before", BUCKET)


def running_count(df: DataFrame, entity: list[str], ts: str, flag: str, out: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this row, per entity."""
    d = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(ts))
    f = F.col(flag).cast("long")
    inner = (Window.partitionBy(*entity, BUCKET).orderBy(F.col(ts))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn(out, F.sum(f).over(inner))
    summary = d.groupBy(*entity, BUCKET).agg(F.sum(f).alias("_n"))
    outer = (Window.partitionBy(*entity).orderBy(F.col(BUCKET))
             .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*entity, BUCKET, F.coalesce(F.sum("_n").over(outer), F.lit(0)).alias("_offset"))
    j = d.join(summary, [*entity, BUCKET], "left")
    return j.withColumn(out, F.col(out) + F.col("_offset")).drop("_offset", BUCKET)
