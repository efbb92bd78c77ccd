"""Keyed tables: one row per key, the latest write winning whole.

A keyed table is stored as Parquet under one folder, with one sub-folder per
load (``load=<id>``). An upsert writes only the rows that beat what the table
already holds for their key, so loading the same input twice writes nothing
the second time; replaying a load id overwrites just that load's folder, which
makes stream micro-batches safe to repeat. Reading the table resolves each key
to its winning row. Compaction writes that resolved view to a new location and
never rewrites a folder while reading it.

The winner per key is found with an aggregate rather than a window: the
partial aggregation before the shuffle collapses repeated keys inside each
task, so a key holding a large share of the rows never lands whole in one
task, and duplicates are not shuffled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import path_exists

LOAD_COLUMN = "load"


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the row with the greatest ``order`` wins whole.

    Rows equal in ``order`` are decided by their values, so the result never
    depends on partitioning. Output columns keep the input order.
    """
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*[F.col(f"`{c}`") for c in values]).alias("_v"))
    won = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("_w"))
    return won.select(*[F.col(f"`{k}`") for k in keys],
                      *[F.col("_w._v").getField(c).alias(c) for c in values]).select(*df.columns)


def within_keys(keys: DataFrame, names: list[str]) -> Column:
    """A condition that holds for every row whose ``names`` equal those of a row of ``keys``, and for few others.

    It gives the lowest and highest value of each column. Parquet files keep these for every block of rows, so a scan
    under the condition passes over files from other days or of other keys without reading their rows. Timestamps count
    only in files written with ``spark.sql.parquet.outputTimestampType`` set to ``TIMESTAMP_MICROS``.
    """
    kinds = dict(keys.dtypes)
    # Microseconds do not depend on a time zone on their way through Python.
    plain = {k: F.unix_micros(k) if kinds[k] == "timestamp" else F.col(k) for k in names if kinds[k] != "timestamp_ntz"}
    if not plain:
        return F.lit(True)
    ends = keys.agg(*[F.struct(F.min(v), F.max(v), F.count_if(v.isNull())) for v in plain.values()]).first()
    condition = F.lit(True)
    for k, (low, high, nulls) in zip(plain, ends):
        bounds = [F.timestamp_micros(F.lit(v).cast("long")) if kinds[k] == "timestamp" else F.lit(v).cast(kinds[k]) for v in (low, high)]
        inside = F.col(k).between(*bounds)
        condition &= inside | F.col(k).isNull() if nulls else inside
    return condition


def newest_first(df: DataFrame, entity: list[str], ts: str, n: int | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """Each entity's rows ranked newest first (rank 1), keeping the ``n`` newest.

    With ``n`` set and a date or timestamp ``ts``, the ``n`` newest rows of
    every (entity, day) are kept first, in windows split by day, so the final
    ranking per entity sees at most ``n`` rows per day however many rows a
    busy entity has.
    """
    if n is not None and dict(df.dtypes).get(ts) in ("timestamp", "timestamp_ntz", "date"):
        day = F.to_date(F.col(ts))
        per_day = Window.partitionBy(*entity, day).orderBy(F.col(ts).desc())
        df = df.withColumn("_day_rank", F.row_number().over(per_day)).where(F.col("_day_rank") <= n).drop("_day_rank")
    w = Window.partitionBy(*entity).orderBy(F.col(ts).desc())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n) if n is not None else ranked


@dataclass
class KeyedTable:
    """A keyed Parquet table that accepts upserts.

    ``keys`` identify a row; ``order`` columns (stored with the row) decide
    which write wins: a greater ``order`` replaces a smaller one, an equal or
    smaller one changes nothing.
    """

    spark: SparkSession
    path: str
    keys: list[str]
    order: list[str]
    columns: list[str] = field(default_factory=list)

    def stored(self, exclude_load: str | None = None) -> DataFrame | None:
        """The rows of all loads, or of all but one, winners or not; None before the first load."""
        if not path_exists(self.spark, self.path):
            return None
        df = self.spark.read.option("basePath", self.path).parquet(self.path)
        df = df.withColumn(LOAD_COLUMN, F.col(LOAD_COLUMN).cast("string"))
        if exclude_load is not None:
            df = df.where(F.col(LOAD_COLUMN) != F.lit(exclude_load))
        return df

    def upsert(self, df: DataFrame, load_id: str | int | None = None, only_winners: bool = True,
               changes: Observation | None = None) -> str:
        """Write the rows of ``df`` that win against the stored table.

        ``df`` must hold the key, value and order columns. Returns the load id
        used. Repeating a load id replaces that load's rows.

        With ``only_winners`` the load is compared with the stored keys first,
        so rows that would change nothing are not written. Only stored rows
        between the load's lowest and highest keys are read; for this, the
        keys of ``df`` are computed once more. Streams turn it off:
        each micro-batch then writes its own latest rows without scanning the
        table, and reads resolve the winners.

        ``changes`` receives ``added``, the keys new to the table, and ``replaced``, those whose stored row the load
        beats. It needs ``only_winners``, and stays empty for a load without rows.
        """
        load_id = str(load_id) if load_id is not None else uuid.uuid4().hex[:12]
        if not self.columns:
            self.columns = [c for c in df.columns if c not in self.order]
        incoming = latest_by_key(df.select(*self.columns, *self.order), self.keys, self.order)
        stored = self.stored(exclude_load=load_id) if only_winners else None
        held = F.lit(False)
        if stored is not None:
            near = stored.where(within_keys(df, self.keys)).select(*self.keys, *self.order)
            best = latest_by_key(near, self.keys, self.order)
            best = best.select(*[F.col(k).alias(f"_s_{k}") for k in self.keys],
                               F.struct(*[F.col(o) for o in self.order]).alias("_s_order"))
            cond = None
            for k in self.keys:
                c = incoming[k].eqNullSafe(best[f"_s_{k}"])
                cond = c if cond is None else cond & c
            joined = incoming.join(best, cond, "left")
            wins = F.col("_s_order").isNull() | (F.struct(*[incoming[o] for o in self.order]) > F.col("_s_order"))
            incoming = joined.where(wins).select(*[incoming[c] for c in incoming.columns], F.col("_s_order").isNotNull().alias("_held"))
            held = F.col("_held")
        if changes is not None:
            incoming = incoming.observe(changes, F.count_if(~held).alias("added"), F.count_if(held).alias("replaced"))
        incoming = incoming.drop("_held")
        (incoming.write.mode("overwrite").parquet(f"{self.path}/{LOAD_COLUMN}={load_id}"))
        return load_id

    def upsert_loads(self, df: DataFrame, load_column: str) -> None:
        """Write each value of ``load_column`` as its own load, in one job.

        Every load keeps its own latest row per key; reads resolve winners
        across loads. A load id written again replaces that load's rows only
        (dynamic partition overwrite), so the job can be repeated safely.
        """
        if not self.columns:
            self.columns = [c for c in df.columns if c not in self.order and c != load_column]
        keyed = latest_by_key(df.select(*self.columns, *self.order, load_column),
                              [*self.keys, load_column], self.order)
        (keyed.withColumn(LOAD_COLUMN, F.col(load_column).cast("string"))
         .select(*self.columns, *self.order, LOAD_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_COLUMN).parquet(self.path))

    def load_ids(self) -> list[str]:
        """Ids of the stored loads (file-system listing only)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        prefix = f"{LOAD_COLUMN}="
        return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(root)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)]

    def read(self, with_order: bool = False) -> DataFrame:
        """The table: one row per key, its winning row.

        A table holding a single load (a first load or a compacted copy) has
        one row per key already and is read without an aggregation.
        """
        raw = self.stored()
        if raw is None:
            raise FileNotFoundError(f"keyed table {self.path} holds no load yet")
        cols = self.columns or [c for c in raw.columns if c not in self.order and c != LOAD_COLUMN]
        if len(self.load_ids()) == 1:
            won = raw.select(*cols, *self.order)
        else:
            won = latest_by_key(raw.select(*cols, *self.order), self.keys, self.order)
        return won if with_order else won.select(*cols)

    def rows_of(self, keys: DataFrame, on: list[str] | None = None) -> DataFrame:
        """The winning rows, order columns included, of the keys in ``keys``; NULL keys are never found.

        Other rows leave before the aggregation. ``on`` may name some of the key columns.
        """
        held = self.stored().select(*self.columns, *self.order).join(keys, on or self.keys, "left_semi")
        return latest_by_key(held, self.keys, self.order)

    def has_loads(self) -> bool:
        return path_exists(self.spark, self.path)

    def load_rows(self, load_id: str) -> int:
        """Rows written by one load."""
        return self.spark.read.parquet(f"{self.path}/{LOAD_COLUMN}={load_id}").count()

    def loads(self) -> DataFrame:
        """Row counts per stored load."""
        raw = self.stored()
        return raw.groupBy(LOAD_COLUMN).count()

    def compact(self, target: str) -> "KeyedTable":
        """Write the resolved table to ``target`` as a single load and return it.

        The source folder is only read; ``target`` must be a new location.
        """
        self.read(with_order=True).write.mode("errorifexists").parquet(f"{target}/{LOAD_COLUMN}=compact")
        return KeyedTable(self.spark, target, self.keys, self.order, list(self.columns))
