"""Compare a Spark query with an SQL statement of the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["airports", "weather_stations", "flight_records", "monthly_delay_stats", "flight_samples",
              "station_readings", "aircraft_messages", "weather_messages"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def assert_matches(df, sf_dir: str, sql: str):
    names, expected = duckdb_rows(sf_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want)
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have]
        raise AssertionError(f"{len(missing)} rows differ, e.g. {missing[:3]}")
