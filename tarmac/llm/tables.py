"""Helpers the text operators share: written intermediate tables, skew-safe joins, bounded samples, words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_location

# ASCII white space; every other character belongs to a word.
SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The lineage ends there: a lost executor repeats reads of the files, not the work before them, and
    values that depend on how rows were dealt to tasks are fixed from then on.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row per key), however large a group is.

    ``size`` is the column of ``groups`` that counts the rows of a key. Fewer than ``most`` keys can hold over
    1/``most`` of all rows, so those are broadcast and their rows stay where they are. The other rows are
    shuffled by key, and none of their keys can fill a task. ``rows`` is read three times: pass a saved table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.filter(F.col(size) * most > total)
    small = groups.filter(F.col(size) * most <= total)
    few = F.broadcast(large)
    return (rows.join(few, keys)
                .unionByName(rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(small, keys, "left")))


def without_spaces(text: Column) -> Column:
    """The text with all ASCII white space deleted; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; null ids go to fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(1))


def sample_per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each class, chosen by a hash of ``key``: the same rows on each run.

    Classes with fewer rows stay whole. The chance of a row follows from its class's count, so no class is
    gathered or sorted, and the rows stay where they are unless there are over 100,000 classes.
    """
    counts = save(rows.groupBy(label).agg(F.count("*").alias("_class_rows")), "class-counts")
    counts = F.broadcast(counts) if counts.count() <= 100_000 else counts
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(counts, label).filter(draw * F.col("_class_rows") < most).drop("_class_rows")


def bitmap_filter(keys: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """A filter of fixed size over the 64-bit hashes in ``key``: at most 2**(bits - 15) rows of 4 KB each.

    Use it with ``with_mark``. It passes every hash of ``keys`` and a few others, more of them as it fills up.
    """
    slot = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    return (keys.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
                .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))


def with_mark(rows: DataFrame, key: Column, marks: DataFrame, name: str, bits: int = 26) -> DataFrame:
    """Add the boolean ``name``: whether the hash ``key`` passes the filter. No row is shuffled."""
    slot = F.pmod(key, F.lit(1 << bits)) + 1
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    hit = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(slot))
                .join(F.broadcast(marks), "_bucket", "left")
                .withColumn(name, hit).drop("_bucket", "_bitmap"))
