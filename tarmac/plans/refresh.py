"""Keep the nine warehouse tables up to date with new deliveries, without building them again.

A warehouse is a folder with two keyed tables of typed lines, ``monthly`` and ``samples``, and one keyed table for each
published table. A refresh stores the new lines and computes again only those groups (airports, carriers, months, routes,
flights) that a changed line belongs to or has left. Of these it writes the rows that differ from the published ones. A row
that is no longer published stays stored with ``withdrawn`` set, until the table is compacted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable, latest_by_key
from tarmac.plans import feeds
from tarmac.plans import warehouse as W

# Relative difference up to which two sums are equal: they depend on the order in which rows are added.
SAME = 1e-9
REPORT_SCHEMA = ("table_name string, rows_before bigint, rows_after bigint, added bigint, withdrawn bigint, changed bigint, "
                 "unchanged bigint")


@dataclass(frozen=True)
class Published:
    """A published table: its key, how it follows from the fact table or the samples, and the columns that group these."""

    name: str
    keys: list[str]
    frame: Callable[[DataFrame], DataFrame]
    groups: list[str]


FACT = Published("fact_flight_delays", ["airport", "carrier", "year", "month"], W.fact_flight_delays_frame, [])
# An empty list of groups stands for one group of all rows.
FROM_FACT = [
    Published("dim_airports", ["airport_code"], W.dim_airports_frame, ["airport"]),
    Published("dim_airlines", ["carrier_code"], W.dim_airlines_frame, ["carrier"]),
    Published("airport_performance", ["airport"], W.airport_performance_frame, ["airport"]),
    Published("airline_performance", ["carrier"], W.airline_performance_frame, ["carrier"]),
    Published("monthly_trends", ["year", "month"], W.monthly_trends_frame, ["year", "month"]),
    Published("delay_causes", ["delay_cause"], W.delay_causes_frame, []),
]
ROUTES = Published("route_analysis", ["origin_airport", "dest_airport", "airline"], W.route_analysis_frame,
                   ["codigo_aeropuerto_origen", "codigo_aeropuerto_destino", "aerolinea"])
SAMPLES = Published("fact_flight_samples", ["flight_id"], W.fact_flight_samples_frame, ["id_vuelo"])
TABLES = [FACT, *FROM_FACT, ROUTES, SAMPLES]


def _same(a: Column, b: Column, kind: str) -> Column:
    if kind not in ("double", "float"):
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def compare(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``after``, and those only in ``before``, with a ``change``: added, withdrawn, changed or unchanged.

    Keys are never NULL. In other columns NULL equals NULL, and floating-point numbers may differ by a billionth.
    """
    values = [c for c in after.columns if c not in keys]
    old, new = (df.select(*keys, F.struct(F.lit(True), *values).alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    equal = F.lit(True)
    for c in values:
        equal &= _same(F.col(f"_old.{c}"), F.col(f"_new.{c}"), dict(after.dtypes)[c])
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "withdrawn").when(equal, "unchanged").otherwise("changed")
    row = F.coalesce("_new", "_old")
    return old.join(new, keys, "full").select(*keys, *[row[c].alias(c) for c in values], change.alias("change")).select(*after.columns, "change")


class Warehouse:
    """The stored warehouse in the folder ``path``. Its first refresh builds it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.monthly, self.samples = (KeyedTable(spark, f"{path}/{spec.name}", list(spec.key), list(spec.order), list(spec.columns))
                                      for spec in (feeds.MONTHLY, feeds.SAMPLES))

    def _stored(self, table: Published) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{table.name}", table.keys, ["refresh"])

    def read(self, name: str) -> DataFrame:
        """A published table by its name."""
        table = next(t for t in TABLES if t.name == name)
        return self._stored(table).read().where(~F.col("withdrawn")).drop("withdrawn")

    def _take_in(self, lines: DataFrame, spec: feeds.FeedSpec, table: KeyedTable, load: str) -> DataFrame:
        """Store the lines that change ``table`` and return them."""
        table.upsert(spec.typer(lines).where(spec.storable()).select(*spec.columns, *spec.order), load)
        return self.spark.read.parquet(f"{table.path}/load={load}").select(*spec.columns)

    def _publish(self, table: Published, after: DataFrame, touched: DataFrame | None, number: int) -> tuple:
        """Store what differs between ``after`` and the published rows whose keys are in ``touched`` (all rows if None)."""
        stored, load = self._stored(table), f"r{number:09d}"
        held = stored.stored(load)
        if held is None:
            before, rows_before = after.limit(0), 0
        else:
            now = latest_by_key(held.drop("load"), table.keys, ["refresh"]).where(~F.col("withdrawn"))
            rows_before = now.count()
            before = now if touched is None else now.join(touched, table.keys, "left_semi")
        changes = compare(before.select(*after.columns), after, table.keys).where("change <> 'unchanged'")
        written = changes.withColumns({"withdrawn": F.col("change") == "withdrawn", "refresh": F.lit(number)})
        written.write.mode("overwrite").parquet(f"{stored.path}/load={load}")
        counts = {r["change"]: r["count"] for r in self.spark.read.parquet(f"{stored.path}/load={load}").groupBy("change").count().collect()}
        added, withdrawn, changed = (counts.get(c, 0) for c in ("added", "withdrawn", "changed"))
        return table.name, rows_before, rows_before + added - withdrawn, added, withdrawn, changed, rows_before - withdrawn - changed

    def refresh(self, monthly: DataFrame, samples: DataFrame, number: int) -> DataFrame:
        """Take in new lines of both feeds and report, per published table, the rows added, changed and withdrawn.

        ``number`` grows with each refresh. One that failed part way is run again with its number and lines.
        """
        load = f"r{number:09d}"
        months = self._take_in(monthly, feeds.MONTHLY, self.monthly, load)
        new_facts = W.fact_flight_delays_frame(months)
        report = [self._publish(FACT, new_facts, new_facts.select(*FACT.keys), number)]
        fact = self.read(FACT.name)
        for table in FROM_FACT:
            if table.groups:
                groups = new_facts.select(*table.groups).distinct()
                keys = groups.toDF(*table.keys)
                report.append(self._publish(table, table.frame(fact.join(groups, table.groups, "left_semi")), keys, number))
            else:
                report.append(self._publish(table, table.frame(fact), None, number))

        flights = self._take_in(samples, feeds.SAMPLES, self.samples, load)
        ids = flights.select("id_vuelo")
        # A corrected flight may have left its route, so the routes of all its stored versions count.
        stored = self.samples.stored()
        routes = stored.join(ids, "id_vuelo", "left_semi").select(*ROUTES.groups).dropna().distinct()
        on_routes = stored.join(routes, ROUTES.groups, "left_semi").select("id_vuelo").distinct()
        current = self.samples.rows_of(on_routes).join(routes, ROUTES.groups, "left_semi")
        report.append(self._publish(ROUTES, ROUTES.frame(current), routes.toDF(*ROUTES.keys), number))
        report.append(self._publish(SAMPLES, SAMPLES.frame(flights), ids.toDF(*SAMPLES.keys), number))
        return self.spark.createDataFrame(report, REPORT_SCHEMA)
