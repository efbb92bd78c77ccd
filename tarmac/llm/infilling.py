"""Fill-in-the-middle training texts: a text's middle moves to its end, so that a model learns to write what lies between.

Texts are cut between units: a run of the letters A-Z and a-z, or any other single character. A pattern is made for
each row, whose counted quantifiers say how many units the prefix and the middle have, so one match captures all three
parts. The quantifiers are possessive: they never go back, so the match takes no more stack for a long text than for a
short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts in a hundred that change, and how many of those have the suffix first.
CHANGED, SUFFIX_FIRST = 90, 20
PLAIN, PSM, SPM = "plain", "psm", "spm"


def draws(key: Column, seed: int = 1, count: int = 4) -> list[Column]:
    """``count`` (8 at most) unsigned 32-bit numbers that follow from ``key`` and ``seed`` alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Add ``units``, ``form`` and ``output`` to ``docs``; columns of these names are replaced.

    Two draws cut the text after any of its ``units``, both ends included, so parts may be empty. ``form`` tells how
    ``output`` was made:

    - ``psm``: prefix, suffix and middle, each after its marker;
    - ``spm``: suffix, prefix and middle, each after its marker;
    - ``plain``: the text as it was. So are empty texts, texts that hold a marker already, and some others by a draw.

    Nulls count as empty texts. Rows with the same key and text get the same output. An empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("units", "form", "output")]
    one, other, change, order = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    counted = docs.select(*kept, whole.alias("_text"), F.regexp_count(whole, F.lit(UNIT)).cast("long").alias("units"))
    form = (F.when((F.col("_text") == "") | marked | (change % 100 >= CHANGED), PLAIN)
             .when(order % 100 < SUFFIX_FIRST, SPM).otherwise(PSM))
    cuts = [draw % (F.col("units") + 1) for draw in (one, other)]
    drawn = counted.select("*", form.alias("form"), F.least(*cuts).alias("_first"), F.greatest(*cuts).alias("_last"))
    parts = F.format_string(rf"\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)((?s:.*+))", "_first", F.col("_last") - F.col("_first"))
    places = F.when(F.col("form") == SPM, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    made = F.when(F.col("form") == PLAIN, F.col("_text")).otherwise(F.regexp_replace("_text", parts, places))
    return drawn.select(*kept, "units", "form", made.alias("output"))


def parts(output: Column, form: Column) -> Column:
    """``prefix``, ``middle`` and ``suffix`` of an output that is not plain; null for a plain one."""
    def between(marker: str, following: str) -> Column:
        # No part holds a marker, so each marker stands once in the output.
        return F.substring_index(F.substring_index(output, following, 1), marker, -1)

    return F.when(form != PLAIN, F.struct(
        F.when(form == PSM, between(PREFIX, SUFFIX)).otherwise(between(PREFIX, MIDDLE)).alias("prefix"),
        F.substring_index(output, MIDDLE, -1).alias("middle"),
        F.when(form == PSM, between(SUFFIX, MIDDLE)).otherwise(between(SUFFIX, PREFIX)).alias("suffix")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    found = parts(output, form)
    return F.when(form == PLAIN, output).otherwise(F.concat(found["prefix"], found["middle"], found["suffix"]))
