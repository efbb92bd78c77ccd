"""Refreshing the stored warehouse with corrected lines."""

from __future__ import annotations

from conftest import data
from tarmac.plans.refresh import TABLES, Warehouse
from tarmac.session import new_location
from tarmac.sources.tables import read_table

SAMPLE = "batch_id long, line_no long, flight_id string, origin_airport string, dest_airport string, airline string, flight_date string, arrival_delay_min string"


def test_corrections_move_and_withdraw_rows(spark):
    root = data("sf0.001")
    monthly, samples = (read_table(spark, root, f).limit(0) for f in ("monthly_delay_stats", "flight_samples"))

    # Made-up flights: the second delivery moves one to another route, and takes the date from another.
    def lines(rows):
        return samples.unionByName(spark.createDataFrame(rows, SAMPLE), allowMissingColumns=True)

    warehouse = Warehouse(spark, new_location(spark, "warehouse"))
    first = lines([(1, 1, "a", "X", "Y", "Z", "2024-01-01", "5"), (1, 2, "b", "X", "Y", "Z", "2024-01-01", "50"), (1, 3, "c", "X", "W", "Z", "2024-01-02", None)])
    second = lines([(2, 1, "c", "X", "V", "Z", "2024-01-02", None), (2, 2, "b", "X", "Y", "Z", None, "50")])

    def report(*args):
        return {r[0]: tuple(r)[1:] for r in warehouse.refresh(monthly, *args).collect()}

    built = report(first, 1)
    assert built["route_analysis"] == (0, 2, 2, 0, 0, 0) and built["fact_flight_samples"] == (0, 3, 3, 0, 0, 0)
    assert set(built) == {t.name for t in TABLES} and built["dim_airports"] == (0, 0, 0, 0, 0, 0)
    changed = report(second, 2)
    assert changed["route_analysis"] == (2, 2, 1, 1, 0, 1) and changed["fact_flight_samples"] == (3, 2, 0, 1, 1, 1)
    # A refresh that is run again with its number gives the same report and tables; a later one finds nothing new.
    assert report(second, 2) == changed
    assert report(second, 3)["route_analysis"] == (2, 2, 0, 0, 0, 2)
    assert {tuple(r)[:4] for r in warehouse.read("route_analysis").collect()} == {("X", "Y", "Z", 2), ("X", "V", "Z", 1)}
    assert {r["flight_id"] for r in warehouse.read("fact_flight_samples").collect()} == {"a", "c"}
