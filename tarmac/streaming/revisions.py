"""Sums that follow revised rows.

A live row may come again with other values, late or repeated. Its share in the sums is then taken back and the new one
added. Each micro-batch stores only the differences it makes, under its own id, so a repeated batch replaces its own
differences and none is counted twice. The sums are the total of all differences, whatever the order of the rows and
however they were split into micro-batches. No streaming state grows: what is stored are the rows and the differences.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable, latest_by_key
from tarmac.session import path_exists


@dataclass
class RevisedSums:
    """Sums by group over the rows of a keyed table.

    ``shares`` turns rows into their shares: any number for each row, with the ``groups`` and ``sums`` columns. The first of
    ``sums`` counts what a group holds: a group where it is back at zero is gone. Differences are stored below ``path``.
    """

    rows: KeyedTable
    path: str
    groups: list[str]
    sums: list[str]
    shares: Callable[[DataFrame], DataFrame]

    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Store the rows of ``batch`` that are new or later than the stored ones, and the differences they make."""
        keys, order, columns = self.rows.keys, self.rows.order, self.rows.columns
        incoming = latest_by_key(batch.select(*columns, *order), keys, order)
        stored = self.rows.stored(load_id)
        if stored is None:
            won, lost = incoming.persist(), None
        else:
            same = reduce(lambda a, b: a & b, (stored[k].eqNullSafe(incoming[k]) for k in keys))
            # Both versions of a row meet in one group; the later one wins.
            held = stored.select(*columns, *order).join(incoming, same, "left_semi")
            both = latest_by_key(held, keys, order).withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
            version = F.struct(*[F.col(o) for o in order], ~F.col("_new"), F.struct(*[F.col(c) for c in columns], *[F.col(o) for o in order]).alias("row"))
            pairs = both.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
                F.max(F.when(F.col("_new"), version)).alias("new"), F.max(F.when(~F.col("_new"), version)).alias("old"))
            pairs = pairs.where(F.col("old").isNull() | (F.col("new") > F.col("old"))).persist()
            won, lost = pairs.select("new.row.*"), pairs.where("old is not null").select("old.row.*")
        try:
            changes = self.shares(won)
            if lost is not None:
                less = self.shares(lost)
                changes = changes.unionByName(less.select(*self.groups, *[(-F.col(s)).alias(s) for s in self.sums]))
            changes.groupBy(*self.groups).agg(*[F.sum(s).alias(s) for s in self.sums]).write.mode("overwrite").parquet(f"{self.path}/load={load_id}")
            self.rows.upsert(won, load_id, only_winners=False)
        finally:
            (won if lost is None else pairs).unpersist()

    def read(self) -> DataFrame | None:
        """The groups and their sums now; None before the first batch."""
        if not path_exists(self.rows.spark, self.path):
            return None
        changes = self.rows.spark.read.option("basePath", self.path).parquet(self.path)
        return changes.groupBy(*self.groups).agg(*[F.sum(s).alias(s) for s in self.sums]).where(F.col(self.sums[0]) > 0)
