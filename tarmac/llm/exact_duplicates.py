"""Exact duplicates by progressive refinement: length, then a prefix's hash, then the hash of the whole text.

Texts count as equal when they differ in ASCII white space only. Most documents share neither length nor beginning
with another one and leave after the first pass, which moves nothing but small counts. Only the survivors' texts are
hashed whole and grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import bitmap_filter, join_groups, save, with_mark, without_spaces

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs`` with the fate of its text.

    ``docs`` has ``doc_id`` and ``text``; ``carry`` names the columns to return (all by default). Added are:

    - ``keep_id``: the id of the row that stays in this row's group of equal texts: the one with the most
      characters, white space included, then the smallest id (null last), then any one of identical rows;
    - ``group_size``: the number of rows in the group;
    - ``kept``: whether this is the row that stays.

    A null text counts as empty, and all empty texts are equal. Columns of these three names are replaced. An empty
    table gives an empty result.
    """
    carry = [c for c in carry or docs.columns if c not in ("keep_id", "group_size", "kept")]
    bare = without_spaces(F.col("text"))
    shape = F.xxhash64(F.length(bare), F.substring(bare, 1, PREFIX_CHARS))
    shared = docs.groupBy(shape.alias("_shape")).count().filter("count > 1")

    marked = with_mark(docs, shape, bitmap_filter(shared, "_shape"), "_shared")
    rows = save(marked.select(
        *carry, F.col("doc_id").alias("_id"), F.length(F.coalesce("text", F.lit(""))).alias("_chars"),
        F.when(F.col("_shared"), F.sha2(bare, 256)).alias("_digest"),
        F.monotonically_increasing_id().alias("_row")), "exact-duplicates")

    best = F.min(F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id"), F.col("_row")))
    groups = (rows.filter("_digest is not null").groupBy("_digest")
                  .agg(best.alias("_best"), F.count("*").alias("_size")).filter("_size > 1"))
    found = join_groups(rows.filter("_digest is not null"), groups, ["_digest"], "_size")
    alone = rows.filter("_digest is null")
    together = found.unionByName(alone, allowMissingColumns=True)
    in_group = F.col("_size").isNotNull()
    return together.select(
        *carry,
        F.when(in_group, F.col("_best._id")).otherwise(F.col("_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_best._row") == F.col("_row"), F.lit(True)).alias("kept"))
