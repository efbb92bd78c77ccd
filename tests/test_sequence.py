"""Bucketed per-entity sequence operators equal one window over the whole entity."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.sequence import running_count, with_previous


def make_positions(spark):
    random.seed(11)
    base = dt.datetime(2024, 3, 4)
    data = []
    for e in ["a", "b", "c"]:
        ts = sorted(random.sample(range(0, 7 * 24 * 3600), 300))
        data += [(e, base + dt.timedelta(seconds=s), random.random() < 0.3) for s in ts]
    # One entity holds far more rows than the others.
    ts = sorted(random.sample(range(0, 7 * 24 * 3600), 3000))
    data += [("hot", base + dt.timedelta(seconds=s), random.random() < 0.3) for s in ts]
    return spark.createDataFrame(data, "e string, t timestamp, f boolean")


def test_with_previous_matches_window(spark):
    df = make_positions(spark)
    got = with_previous(df, ["e"], "t", ["f"]).select("e", "t", F.col("_prev.t").alias("pt"), F.col("_prev.f").alias("pf"))
    w = Window.partitionBy("e").orderBy("t")
    want = df.select("e", "t", F.lag("t").over(w).alias("pt"), F.lag("f").over(w).alias("pf"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_count_matches_window(spark):
    df = make_positions(spark)
    got = running_count(df, ["e"], "t", "f", "n").select("e", "t", "n")
    w = Window.partitionBy("e").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("e", "t", F.sum(F.col("f").cast("long")).over(w).alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
