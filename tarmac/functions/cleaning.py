"""Column expressions that turn raw feed text into typed values.

Every function returns a built-in Spark ``Column``: no Python runs per row,
the expressions stay inside whole-stage code generation, and they behave the
same with ANSI mode on or off because each parse uses a ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A decimal number that may carry an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A station reading the hourly files publish as a clean number.
READING_TEXT = r"^[0-9.-]+$"
# The trace amount a station reports as "T".
TRACE_VALUE = 0.001
# A 24-hour wall clock "HH:mm".
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
# A calendar date "yyyy-MM-dd".
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A local date-time "yyyy-MM-dd HH:mm:ss" with a space or "T" between the parts.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A station reading time "yyyy-MM-ddTHH:mm:ss".
STATION_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Present-weather codes to condition numbers; the first code found wins.
WEATHER_CODE_RULES = [("RA", 1), ("SN", 2), ("FG", 3), ("BR", 4), ("TS", 5)]
# Names of the condition numbers above.
CONDITION_NAMES = {1: "rain", 2: "snow", 3: "fog", 4: "mist", 5: "thunderstorm"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero ("12.7" -> 12, "-12.7" -> -12); else NULL.

    Spaces around the number are allowed; an exponent, "n/a" or an
    out-of-range value gives NULL.
    """
    t = F.trim(_col(c))
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike(DECIMAL_TEXT), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int")))


def text_to_double(c: str | Column) -> Column:
    """Numeric text as a double; anything else ("NA", "", "NaN") is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def text_to_float(c: str | Column) -> Column:
    """Numeric text as a float; anything else is NULL."""
    return text_to_double(c).cast("float")


def duration_to_minutes(c: str | Column) -> Column:
    """``"HH:MM"`` to ``hours * 60 + minutes`` as a float.

    Only the first two colon-separated parts count, so ``"01:30:45"`` is 90.
    The sign belongs to the hours only (``"-01:30"`` is -30). NULL text, a
    single part (``"90"``) or a part that is not a number gives 0.
    """
    parts = F.split(_col(c), ":")
    hours = F.get(parts, 0).try_cast("float")
    minutes = F.get(parts, 1).try_cast("float")
    return F.coalesce(hours * F.lit(60).cast("float") + minutes, F.lit(0.0).cast("float"))


def json_value(v: Column, kind: str) -> Column:
    """A variant's value as ``kind`` (string, boolean, bigint or double) when it is of that JSON type; else NULL."""
    types = {"string": ["STRING"], "boolean": ["BOOLEAN"], "bigint": ["BIGINT"], "double": ["BIGINT", "DECIMAL", "DOUBLE"]}
    found = F.substring_index(F.schema_of_variant(v), "(", 1)
    return F.when(found.isin(*types[kind]), F.try_variant_get(v, "$", kind))


def equals_flag(c: str | Column, value: str) -> Column:
    """True when the text is exactly ``value``; NULL gives false."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def differs_flag(c: str | Column, value: str) -> Column:
    """True when the text is not exactly ``value``; NULL gives false."""
    return F.coalesce(_col(c) != F.lit(value), F.lit(False))


def parse_date(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd`` naming a real calendar day as a date; else NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def date_at_clock(date: str | Column, clock: str | Column) -> Column:
    """A trimmed ``HH:mm`` clock placed on a date, as a timestamp; else NULL.

    There is no rollover: a clock after midnight stays on the same date.
    """
    t = F.trim(_col(clock))
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), t)
    return F.when(t.rlike(CLOCK_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")))


def parse_local_datetime(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or ``T``) as a zone-less local timestamp; else NULL."""
    t = _col(c)
    text = F.regexp_replace(t, "T", " ")
    return F.when(t.rlike(DATETIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_station_time(c: str | Column) -> Column:
    """Station ``yyyy-MM-ddTHH:mm:ss`` as a local timestamp; else NULL."""
    t = _col(c)
    return F.when(t.rlike(STATION_TIME_TEXT),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a year and month; a NULL month counts as January.

    A month outside 1-12 or a NULL or out-of-range year gives NULL.
    """
    y, m = _col(year), _col(month)
    ok = y.between(1, 9999) & (m.isNull() | m.between(1, 12))
    return F.when(ok, F.make_date(y, F.coalesce(m, F.lit(1)), F.lit(1)))


def clean_reading(c: str | Column) -> Column:
    """A station reading as a float.

    Text made only of digits, ``.`` and ``-`` is read as a number (NULL when
    that fails, as for ``"1-2"``); exactly ``"T"`` is the trace value; any
    other text (``"72s"``, ``"VRB"``, ``"+5"``, ``" 5"``) is NULL.
    """
    t = _col(c)
    return (F.when(t.rlike(READING_TEXT), t.try_cast("float"))
            .when(t == F.lit("T"), F.lit(TRACE_VALUE).cast("float"))
            .otherwise(F.lit(None).cast("float")))


def reading_is_unreadable(c: str | Column) -> Column:
    """True when the text is present and non-empty but gives no reading."""
    t = _col(c)
    return t.isNotNull() & (t != F.lit("")) & clean_reading(t).isNull()


def weather_condition(c: str | Column) -> Column:
    """Present-weather text to a condition number, case-sensitive, first match wins.

    Rain outranks the others, so ``"TSRA"`` is rain; no match or NULL is 0.
    """
    t = _col(c)
    expr = None
    for code, number in WEATHER_CODE_RULES:
        cond = F.coalesce(t.contains(code), F.lit(False))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.otherwise(F.lit(0))


def condition_name(c: str | Column) -> Column:
    """Condition number to its name; 0 or NULL is ``"clear"``."""
    t = _col(c)
    expr = None
    for number, name in CONDITION_NAMES.items():
        expr = F.when(t == number, F.lit(name)) if expr is None else expr.when(t == number, F.lit(name))
    return expr.otherwise(F.lit("clear"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation; NULL with fewer than two pairs or zero variance."""
    x, y = _col(x).cast("double"), _col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    cov = F.covar_samp(xs, ys)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count_if(both) >= 2, F.try_divide(cov, F.when(den > 0, den)))
