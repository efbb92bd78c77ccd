"""History loads: raw feed lines into typed keyed tables.

A load types the feed, counts lines read, valid and set aside while the data
streams past (one scan, via ``observe``), upserts the storable rows into the
keyed table and writes set-aside rows to a side folder. Each registered job
of this module runs over whole feeds and returns the stored table or a count
report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import KeyedTable
from tarmac.plans import feeds
from tarmac.plans.feeds import FeedSpec
from tarmac.session import new_location, path_exists
from tarmac.schemas import FILE_COLUMNS
from tarmac.sources.csv import read_csv_delivery, read_csv_folder_by_name
from tarmac.sources.tables import read_table

FEED_TABLES = {"flights": "flight_records", "flights_wide": "flight_records",
               "monthly": "monthly_delay_stats", "samples": "flight_samples",
               "stations": "station_readings"}

REPORT_SCHEMA = "target string, rows_read bigint, rows_valid bigint, rows_set_aside bigint, rows_stored bigint"


@dataclass
class LoadReport:
    target: str
    rows_read: int
    rows_valid: int
    rows_set_aside: int
    rows_stored: int
    rows_added: int = 0
    rows_replaced: int = 0

    def as_tuple(self) -> tuple:
        return (self.target, self.rows_read, self.rows_valid, self.rows_set_aside, self.rows_stored)


def keyed_table(spark: SparkSession, spec: FeedSpec, path: str) -> KeyedTable:
    return KeyedTable(spark, path, list(spec.key), list(spec.order), list(spec.columns))


def load_feed(raw: DataFrame, spec: FeedSpec, table: KeyedTable, load_id: str | int | None = None,
              set_aside_path: str | None = None, count_stored: bool = True,
              only_winners: bool = True) -> LoadReport:
    """Type ``raw`` by ``spec`` and upsert its storable rows into ``table``.

    With ``count_stored`` off, ``rows_stored`` is reported as -1 and the
    table is not re-read (for a series of loads counted once at the end).
    With ``only_winners`` off the load writes its own latest rows without
    comparing them with the stored table; reads resolve the winners.
    """
    typed = spec.typer(raw)
    obs = Observation(f"load_{spec.name}")
    typed = typed.observe(obs, F.count(F.lit(1)).alias("read"),
                          F.count_if(spec.valid()).alias("valid"),
                          F.count_if(spec.set_aside()).alias("aside"))
    first_load = not table.has_loads()
    changes = Observation(f"changes_{spec.name}") if only_winners else None
    load_id = table.upsert(typed.where(spec.storable()).select(*spec.columns, *spec.order), load_id,
                           only_winners=only_winners, changes=changes)
    metrics = obs.get
    if set_aside_path and spec.aside and metrics.get("aside", 0):
        candidates = raw
        if spec.aside_raw:
            cond = None
            for c in spec.aside_raw:
                cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
            candidates = raw.where(cond)
        (spec.typer(candidates).where(spec.set_aside()).write.mode("overwrite")
         .parquet(f"{set_aside_path}/load={load_id}"))
    # A first load holds one row per key already, so its row count (from file metadata) is the stored count.
    if not count_stored:
        stored = -1
    else:
        stored = table.load_rows(load_id) if first_load else table.read().count()
    changed = changes.get if changes else {}
    return LoadReport(spec.name, int(metrics.get("read", 0)), int(metrics.get("valid", 0)),
                      int(metrics.get("aside", 0)), int(stored), int(changed.get("added", 0)), int(changed.get("replaced", 0)))


def load_lines(raw: DataFrame, spec: FeedSpec, target: str | None = None) -> tuple[KeyedTable, LoadReport]:
    """Load the lines of a delivery into the keyed table at ``target``, a new one if not given.

    The load's report is stored beside the table, in ``<target>_reports``, and lines set aside in ``<target>_set_aside``.
    """
    spark = raw.sparkSession
    path = target or new_location(spark, f"{spec.name}_table")
    table = keyed_table(spark, spec, path)
    report = load_feed(raw, spec, table, set_aside_path=path + "_set_aside")
    spark.createDataFrame([report.as_tuple()], REPORT_SCHEMA).write.mode("append").parquet(path + "_reports")
    return table, report


def load_csv_file(spark: SparkSession, path: str, spec: FeedSpec, delivery: int, target: str | None = None) -> LoadReport:
    """Load a delivered CSV file of flights, monthly rows or samples. A later delivery has a greater number."""
    return load_lines(read_csv_delivery(spark, path, delivery), spec, target)[1]


def read_csv_folder_delivery(spark: SparkSession, folder: str, spec: FeedSpec, delivery: int, pattern: str = "*.csv") -> DataFrame:
    """The CSV files of one delivery, in any column order, as raw lines of the feed of ``spec``."""
    lines = read_csv_folder_by_name(spark, folder, FILE_COLUMNS[spec.name], pattern, line_column="line_no")
    numbers = {c: F.expr(f"try_cast({c} as int)") for c in ("year", "month") if c in lines.columns}
    return lines.withColumns(numbers | {"batch_id": F.lit(delivery).cast("bigint")})


def load_csv_folder(spark: SparkSession, folder: str, spec: FeedSpec, delivery: int, target: str | None = None,
                    pattern: str = "*.csv") -> tuple[KeyedTable, LoadReport]:
    """Load one delivery's folder of CSV files into the keyed table at ``target``, a new one if not given.

    A later delivery has a greater number and replaces the rows of its keys; rows of other keys stay as they are.
    Loading a delivery again changes nothing.
    """
    return load_lines(read_csv_folder_delivery(spark, folder, spec, delivery, pattern), spec, target)


DELIVERY_SCHEMA = ("target string, delivery string, lines_read bigint, lines_valid bigint, lines_set_aside bigint, "
                   "rows_added bigint, rows_replaced bigint, rows_after bigint")


def load_csv_deliveries(spark: SparkSession, folder: str, deliveries: list[str], tables: str) -> DataFrame:
    """Load deliveries, oldest first, into the four keyed tables below ``tables`` and report what each changed.

    ``folder/<delivery>/<feed>`` holds the CSV files of a feed: flights, monthly, samples or stations. A delivery may lack
    a feed; that gives a row of zeros and the table's size.
    """
    rows = []
    for number, delivery in enumerate(deliveries):
        for spec in (feeds.FLIGHTS, feeds.MONTHLY, feeds.SAMPLES, feeds.STATIONS):
            files, target = f"{folder}/{delivery}/{spec.name}", f"{tables}/{spec.name}"
            if path_exists(spark, files):
                r = load_csv_folder(spark, files, spec, number, target)[1]
            else:
                table = keyed_table(spark, spec, target)
                r = LoadReport(spec.name, 0, 0, 0, table.read().count() if table.has_loads() else 0)
            rows.append((spec.name, delivery, r.rows_read, r.rows_valid, r.rows_set_aside, r.rows_added, r.rows_replaced, r.rows_stored))
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def _load_stored(spark: SparkSession, root: str, spec: FeedSpec, target: str | None = None) -> tuple[KeyedTable, LoadReport]:
    return load_lines(read_table(spark, root, FEED_TABLES[spec.name]), spec, target)


def flight_details_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Detailed flights keyed by (date, origin city, airline), latest delivery winning.

    Lines without a date or origin city are dropped; lines without an airline
    are set aside. Returns the stored table.
    """
    return _load_stored(spark, root, feeds.FLIGHTS, target)[0].read()


def flight_details_wide_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Detailed flights keyed by date, origin, airline, destination and scheduled
    departure, so distinct flights of one airline, city and day are all kept."""
    return _load_stored(spark, root, feeds.FLIGHTS_WIDE, target)[0].read()


def monthly_delays_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Monthly airport-and-carrier rows keyed by (month, airport, carrier)."""
    return _load_stored(spark, root, feeds.MONTHLY, target)[0].read()


def flight_samples_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sampled flights keyed by flight id, latest delivery winning."""
    return _load_stored(spark, root, feeds.SAMPLES, target)[0].read()


def station_weather_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly station readings keyed by (station, reading time)."""
    return _load_stored(spark, root, feeds.STATIONS, target)[0].read()


def flight_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load flights, monthly rows and samples as one job and report each target.

    A failing target does not undo the others; after all three have run, any
    failure is raised so the job ends with a failure status.
    """
    reports, errors = [], []
    for target, spec in [("flights", feeds.FLIGHTS), ("monthly", feeds.MONTHLY), ("samples", feeds.SAMPLES)]:
        try:
            _, report = _load_stored(spark, root, spec)
            report.target = target
            reports.append(report.as_tuple())
        except Exception as exc:  # keep loading the other targets, then fail
            errors.append((target, exc))
    if errors:
        raise RuntimeError(f"history load failed for {[t for t, _ in errors]}") from errors[0][1]
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def flight_details_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the detailed flights twice into one table; the second load writes nothing.

    Returns the table after the second load, which equals a single load.
    """
    path = new_location(spark, "flights_reload")
    table = keyed_table(spark, feeds.FLIGHTS, path)
    raw = read_table(spark, root, "flight_records")
    load_feed(raw, feeds.FLIGHTS, table, "first")
    load_feed(raw, feeds.FLIGHTS, table, "second")
    return table.read()


def audit_counts(typed: DataFrame, spec: FeedSpec, feed: str) -> DataFrame:
    """One row: rows read, valid, set aside, distinct keys stored, valid share.

    Distinct keys are counted with a grouping on the key, so it scales with
    the data; repeated keys are merged before the shuffle.
    """
    flags = typed.select(*spec.key, spec.valid().alias("_v"), spec.set_aside().alias("_a"),
                         spec.storable().alias("_s"))
    per_key = flags.groupBy(*spec.key, "_s").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_v").alias("v"), F.count_if("_a").alias("a"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("rows_valid"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_set_aside"),
        F.count_if("_s").cast("bigint").alias("rows_stored"),
    ).select(F.lit(feed).alias("feed"), "*",
             F.try_divide(F.col("rows_valid").cast("double"),
                          F.when(F.col("rows_read") > 0, F.col("rows_read").cast("double"))).alias("valid_share"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw feed: rows read, rows valid, rows set aside, keys stored, valid share."""
    parts = []
    for feed, spec, table in [("flights", feeds.FLIGHTS, "flight_records"),
                              ("monthly", feeds.MONTHLY, "monthly_delay_stats"),
                              ("samples", feeds.SAMPLES, "flight_samples"),
                              ("stations", feeds.STATIONS, "station_readings"),
                              ("aircraft", feeds.AIRCRAFT, "aircraft_messages"),
                              ("weather", feeds.WEATHER, "weather_messages")]:
        parts.append(audit_counts(spec.typer(read_table(spark, root, table)), spec, feed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_deliveries(raw: DataFrame, spec: FeedSpec, table: KeyedTable) -> DataFrame:
    """Store each delivery (``batch_id``) as its own load of ``table``, all in one job.

    Each delivery keeps its latest row per key and the table resolves
    winners across deliveries on read, exactly as loading the deliveries one
    after another would. Returns the row count of every stored load.
    """
    typed = spec.typer(raw).where(spec.storable()).select(*spec.columns, *spec.order)
    table.upsert_loads(typed.withColumn("_delivery", F.col("batch_id")), "_delivery")
    return table.loads()


COMPACT_COLUMNS = ["estacion_m", "fecha_medicion", "nombre_estacion_m", "temp_ambiente",
                   "precipitacion", "tipo_condicion_climatica", "velocidad_viento"]


def keyed_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Load station deliveries one by one, then compact the table to a new copy.

    The compact copy holds only each key's winning row and equals a single
    load of the whole feed.
    """
    path = new_location(spark, "stations_by_delivery")
    table = keyed_table(spark, feeds.STATIONS, path)
    load_deliveries(read_table(spark, root, "station_readings"), feeds.STATIONS, table)
    compact = table.compact(new_location(spark, "stations_compact"))
    return compact.read().select(*COMPACT_COLUMNS)


# --- the same results stated in SQL (DuckDB, over the raw tables registered as views) ------

def _history_sql() -> str:
    from tarmac.plans.flights import FLIGHT_DETAILS_LOAD_SQL, _FLIGHTS_TYPED_SQL
    from tarmac.plans.warehouse import (_MONTHLY_TYPED_SQL, _SAMPLES_TYPED_SQL, FLIGHT_SAMPLES_LOAD_SQL,
                                        MONTHLY_DELAYS_LOAD_SQL)
    parts = [
        ("flights", _FLIGHTS_TYPED_SQL, "fecha_vuelo IS NOT NULL AND ciudad_origen IS NOT NULL", "aerolinea IS NULL",
         FLIGHT_DETAILS_LOAD_SQL),
        ("monthly", _MONTHLY_TYPED_SQL, "fecha IS NOT NULL AND codigo_aeropuerto IS NOT NULL",
         "codigo_aerolinea IS NULL", MONTHLY_DELAYS_LOAD_SQL),
        ("samples", _SAMPLES_TYPED_SQL, "id_vuelo IS NOT NULL", "false", FLIGHT_SAMPLES_LOAD_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS target, count(*) AS rows_read, count(*) FILTER (WHERE {valid}) AS rows_valid, "
        f"count(*) FILTER (WHERE ({valid}) AND {aside}) AS rows_set_aside, "
        f"(SELECT count(*) FROM ({stored})) AS rows_stored FROM ({typed})"
        for name, typed, valid, aside, stored in parts)


FLIGHT_HISTORY_LOAD_SQL = _history_sql()


def _compaction_sql() -> str:
    from tarmac.plans.weather import STATION_WEATHER_LOAD_SQL
    return f"SELECT {', '.join(COMPACT_COLUMNS)} FROM ({STATION_WEATHER_LOAD_SQL})"


def _reload_sql() -> str:
    from tarmac.plans.flights import FLIGHT_DETAILS_LOAD_SQL
    return FLIGHT_DETAILS_LOAD_SQL


# Loading twice equals loading once; compaction equals a single load of the whole feed.
FLIGHT_DETAILS_RELOAD_SQL = _reload_sql()
KEYED_TABLE_COMPACTION_SQL = _compaction_sql()
