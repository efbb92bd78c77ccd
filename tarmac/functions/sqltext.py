"""DuckDB SQL fragments that state the typing rules of ``cleaning`` in plain SQL.

They build the SQL kept beside several queries: independent
statements of what a query returns, used by the tests to check the Spark
plans against DuckDB over the same tables.
"""

from __future__ import annotations

from tarmac.functions.cleaning import CLOCK_TEXT, DATE_TEXT, DATETIME_TEXT, DECIMAL_TEXT, NUMBER_TEXT, READING_TEXT


def _re(pattern: str) -> str:
    return pattern.strip("^$")


def sql_int(c: str) -> str:
    """Decimal text truncated toward zero, else NULL."""
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_re(DECIMAL_TEXT)}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS INTEGER) END)")


def sql_double(c: str) -> str:
    """Numeric text as a double, else NULL."""
    t = f"trim({c})"
    return f"(CASE WHEN regexp_full_match({t}, '{_re(NUMBER_TEXT)}') THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_float(c: str) -> str:
    return f"CAST({sql_double(c)} AS FLOAT)"


def sql_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_re(DATE_TEXT)}') THEN TRY_CAST({c} AS DATE) END)"


def sql_local_datetime(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_re(DATETIME_TEXT)}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END)")


def sql_clock(date: str, clock: str) -> str:
    t = f"trim({clock})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_re(CLOCK_TEXT)}') "
            f"THEN CAST({date} AS TIMESTAMP) + to_minutes(CAST(CAST(substr({t}, 1, 2) AS INTEGER) * 60 "
            f"+ CAST(substr({t}, 4, 2) AS INTEGER) AS BIGINT)) END)")


def sql_duration(c: str) -> str:
    parts = f"string_split({c}, ':')"
    return (f"coalesce(TRY_CAST({parts}[1] AS FLOAT) * CAST(60 AS FLOAT) + TRY_CAST({parts}[2] AS FLOAT), "
            f"CAST(0 AS FLOAT))")


def sql_reading(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_re(READING_TEXT)}') THEN TRY_CAST({c} AS FLOAT) "
            f"WHEN {c} = 'T' THEN CAST(0.001 AS FLOAT) END)")


def sql_condition(c: str) -> str:
    return (f"(CASE WHEN contains({c}, 'RA') THEN 1 WHEN contains({c}, 'SN') THEN 2 WHEN contains({c}, 'FG') THEN 3 "
            f"WHEN contains({c}, 'BR') THEN 4 WHEN contains({c}, 'TS') THEN 5 ELSE 0 END)")


def sql_ratio(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


def sql_latest(select: str, keys: str, ties: list[str], order: str = "batch_id DESC, line_no DESC") -> str:
    """Rows of ``select`` reduced to one per ``keys``, the greatest ``order`` winning.

    Rows equal in ``order`` are decided by the ``ties`` columns in turn, the
    greatest value winning and NULL counting as smallest, as the Spark plans do.
    """
    tie = "".join(f", {c} DESC NULLS LAST" for c in ties)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}{tie}) "
            f"AS _rn FROM ({select})) WHERE _rn = 1")
