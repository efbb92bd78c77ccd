"""Keyed tables: latest row per key, idempotent upserts, replay and compaction."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable, latest_by_key, newest_first, within_keys
from tarmac.session import new_location


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_last_write_wins_whole_with_nulls(spark):
    df = spark.createDataFrame([("k", "old", 5, 1), ("k", "new", None, 2)], "k string, v string, n int, seq int")
    assert rows(latest_by_key(df, ["k"], ["seq"])) == [("k", "new", None, 2)]


def test_null_keys_are_equal(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("x", 1, "c")], "k string, seq int, v string")
    got = {tuple(r) for r in latest_by_key(df, ["k"], ["seq"]).select("k", "v").collect()}
    assert got == {(None, "b"), ("x", "c")}


def test_result_ignores_partitioning(spark):
    random.seed(3)
    data = [(random.randint(0, 30), random.randint(0, 5), random.randint(0, 1000)) for _ in range(2000)]
    # One key holds a third of all rows.
    data += [(999, i % 7, i) for i in range(1000)]
    df = spark.createDataFrame(data, "k int, seq int, v int")
    a = rows(latest_by_key(df.repartition(1), ["k"], ["seq"]))
    b = rows(latest_by_key(df.repartition(7, "v"), ["k"], ["seq"]))
    assert a == b
    expected = {}
    for k, seq, v in data:
        if k not in expected or (seq, v) > expected[k]:
            expected[k] = (seq, v)
    assert a == sorted((k, s, v) for k, (s, v) in expected.items())


def test_upsert_twice_writes_nothing_new(spark):
    table = KeyedTable(spark, new_location(spark, "t"), ["k"], ["seq"])
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("a", 3, 2)], "k string, v int, seq int")
    table.upsert(df, "first")
    once = rows(table.read())
    table.upsert(df.orderBy(F.desc("v")), "second")
    assert rows(table.read()) == once == [("a", 3), ("b", 2)]
    assert table.load_rows("second") == 0


def test_later_load_replaces_and_replay_is_idempotent(spark):
    table = KeyedTable(spark, new_location(spark, "t"), ["k"], ["seq"])
    table.upsert(spark.createDataFrame([("a", 1, 1)], "k string, v int, seq int"), "1")
    newer = spark.createDataFrame([("a", 9, 5), ("c", 7, 5)], "k string, v int, seq int")
    table.upsert(newer, "2")
    table.upsert(newer, "2")
    assert rows(table.read()) == [("a", 9), ("c", 7)]
    older = spark.createDataFrame([("a", 0, 0)], "k string, v int, seq int")
    table.upsert(older, "3")
    assert rows(table.read()) == [("a", 9), ("c", 7)]


def test_compaction_equals_reading(spark):
    table = KeyedTable(spark, new_location(spark, "t"), ["k"], ["seq"])
    for i in range(3):
        table.upsert(spark.createDataFrame([("a", i, i), (f"k{i}", i, i)], "k string, v int, seq int"), str(i))
    compact = table.compact(new_location(spark, "c"))
    assert rows(compact.read()) == rows(table.read())
    again = compact.compact(new_location(spark, "c2"))
    assert rows(again.read()) == rows(table.read())


def scanned_rows(df):
    """Rows that the Parquet scans of ``df`` hand on when it runs."""
    df.collect()
    plan, found = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName().startswith("Scan parquet"):
            found += node.metrics().apply("numOutputRows").value()
        plan += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_loads_of_other_days_are_not_read(spark):
    table = KeyedTable(spark, new_location(spark, "t"), ["day", "at", "k"], ["seq"])
    for day in range(1, 5):
        rows_ = spark.range(1000).selectExpr(f"date'2024-01-0{day}' as day", f"timestamp'2024-01-0{day} 01:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) as at",
                                             "cast(id as string) as k", "1 as seq")
        table.upsert(rows_, str(day))
    came = rows_.where("k = '7'")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert scanned_rows(table.stored().select("k")) == 4000
        for names in (["day"], ["at"], table.keys):
            assert scanned_rows(table.stored().where(within_keys(came, names)).select("k")) == 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_upsert_finds_null_and_odd_keys(spark):
    schema = "k string, x float, at timestamp, v int, seq int"
    keys = [("a", 0.1, None), (None, float("nan"), None), ("b", None, None), (None, None, None), ("", -0.0, None)]
    table = KeyedTable(spark, new_location(spark, "t"), ["k", "x", "at"], ["seq"])
    table.upsert(spark.createDataFrame([(*k, 1, 1) for k in keys], schema), "1")
    for key in keys:
        table.upsert(spark.createDataFrame([(*key, 2, 1)], schema).withColumn("seq", F.lit(1)).withColumn("v", F.lit(1)))
    assert table.stored().count() == len(keys)
    table.upsert(spark.createDataFrame([(*k, 2, 2) for k in keys], schema), "2")
    table.upsert(spark.createDataFrame([], schema), "3")
    assert [r["v"] for r in table.read().collect()] == [2] * len(keys)


def test_newest_first(spark):
    df = spark.createDataFrame([("s", i) for i in range(30)] + [("t", 1)], "s string, t int")
    got = newest_first(df, ["s"], "t", 24).where("s = 's'").orderBy("rank").collect()
    assert [r["t"] for r in got][:3] == [29, 28, 27] and len(got) == 24


def test_delivery_loads_then_compaction_equal_one_load(spark):
    import os

    from tarmac.plans import feeds, loads
    from tarmac.plans.warehouse import keyed_rows
    from tarmac.sources.tables import read_table

    for sf in ["sf0.001", "odd"]:
        root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
        got = loads.keyed_table_compaction(spark, root)
        want = keyed_rows(read_table(spark, root, "station_readings"), feeds.STATIONS).select(*loads.COMPACT_COLUMNS)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
