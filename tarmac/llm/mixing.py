"""Mixing sources to target weights by weighted sampling without replacement.

Each source's target comes from its weight. A source whose target exceeds its size is taken whole as often as it fits;
the rest of the target is drawn from one more, partial pass. There, every document gets an exponential random key
divided by its quality weight (Efraimidis and Spirakis), and the documents with the smallest keys are taken as long as
their sizes fit the rest. The one other document that comes closest to the gap still left is added if that helps.

No source is sorted as a whole. Its keys fall into fixed buckets whose sizes are summed; only the one bucket in which
the budget ends is put in order. What remains of the draw is one threshold per source, which the documents pass or
fail where they are, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import WORD, save

KEY_BUCKETS = 4096
LEAST_WEIGHT = 0.1
# Largest plan (one row per source) that is broadcast; beyond it the join shuffles.
BROADCAST_SOURCES = 100_000


def words(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: lower, the more of the text is markup and symbols; null and empty texts weigh 1."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>{}\\]+", ""))
    return F.coalesce(F.greatest(F.lit(LEAST_WEIGHT), 1 - 5 * F.try_divide(symbols, F.length(text))), F.lit(1.0))


def cycle_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source`` and ``weight`` for the sources in code-point order, null last, which take ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).alias("weight"))


def targets(sizes: DataFrame, most: float) -> DataFrame:
    """Share the sum of ``size`` by ``weight``; no ``target`` exceeds ``most`` times its source's size.

    What a full source cannot take is shared among the others by weight, until none is above its limit. That is one
    common rate per unit of weight, found by walking the sources in the order in which they fill up.
    """
    fills = F.when(F.col("weight") > 0, most * F.col("size") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("_fills", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("_fills", fills)
                   .withColumn("_full", F.coalesce(F.sum(most * F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                   .withColumn("_open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
                   .withColumn("_rate", F.try_divide(F.sum("size").over(everything) - F.col("_full"), F.col("_open"))))
    rate = F.min(F.when(F.col("_fills") > F.col("_rate"), F.struct("_fills", F.col("source").isNull(), "source", "_rate"))).over(everything)["_rate"]
    target = F.when(F.col("weight") > 0, F.least(most * F.col("size"), F.coalesce(rate * F.col("weight"), most * F.col("size")))).otherwise(0.0)
    return ranked.select("source", "size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with the share of each document in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` gives each ``source`` (null is one) its ``weight``,
    and sources it lacks are left out of the mix. The targets share the size of all documents, in words. Added are:

    - ``size``: the document's words; ``source_size``: those of its source; ``target``: the source's target;
    - ``repeats``: how often the mix takes the document, from 0 to ``most``; ``taken``: ``size`` times ``repeats``.

    A source misses its target by less than one document, and by little if it has many. The same rows and ``seed`` give the same mix. Rows
    alike in id and text share one key and are taken alike. Empty texts count no words and go with their source. Columns of these
    names are replaced; an empty table gives an empty result.
    """
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    # Sorts as -ln(draw) / weight does, from 0 to 1. The least weight spreads evenly, so no bucket gets many keys.
    key = 1 - F.pow(draw, LEAST_WEIGHT / text_weight(F.col("text")))
    bucket = F.floor(F.col("_key") * KEY_BUCKETS)
    keyed = save(docs.select("source", "doc_id", words(F.col("text")).alias("size"), key.alias("_key"))
                     .withColumn("_bucket", bucket), "mixing-keys")

    named = weights.select(F.col("source").alias("_name"), "weight")
    sums = save(keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("size")), "mixing-buckets")
    sizes = sums.groupBy("source").agg(F.sum("size").alias("size"))
    sizes = (sizes.join(named, F.col("source").eqNullSafe(F.col("_name")), "left")
                  .select("source", "size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0))
    plan = save(targets(sizes, most).withColumn("_epochs", epochs)
                .select(F.col("source").alias("_name"), F.col("size").alias("source_size"), "target", "_epochs",
                        (F.col("target") - F.col("_epochs") * F.col("size")).alias("_rest")), "mixing-targets")
    small = plan.count() <= BROADCAST_SOURCES
    planned = F.broadcast(plan) if small else plan
    same = F.col("source").eqNullSafe(F.col("_name"))

    before = F.sum("size").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("size")
    ends = (sums.withColumn("_before", before).join(planned, same)
                .filter((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("size") > F.col("_rest")))
                .select("_name", F.col("_bucket").alias("_end"), "_before", "_rest"))
    last = keyed.join(F.broadcast(ends) if small else ends, same & (F.col("_bucket") == F.col("_end")))
    # Rows with equal keys fit together or not at all.
    filled = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_key"))
    fits = F.col("_filled") <= F.col("_rest")
    cuts = (last.withColumn("_filled", filled).groupBy("_name", "_end")
                .agg(F.max(F.when(fits, F.col("_key"))).alias("_cut"),
                     (F.first("_rest") - F.coalesce(F.max(F.when(fits, F.col("_filled"))), F.first("_before"))).alias("_gap")))
    cuts = save(cuts, "mixing-cuts")
    within = (F.col("_bucket") < F.col("_end")) | F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False))
    off = F.abs(F.col("_gap") - F.col("size"))
    fillers = (keyed.join(F.broadcast(cuts) if small else cuts, same).filter(~within & (off < F.col("_gap")))
                    .groupBy("_name").agg(F.min(F.struct(off, "_key"))["_key"].alias("_filler")))
    final = plan
    for part in (cuts.drop("_gap"), fillers):
        part = part.withColumnRenamed("_name", "_part")
        final = final.join(part, F.col("_name").eqNullSafe(F.col("_part")), "left").drop("_part")
    final = save(final, "mixing-plan")

    # A source without an end bucket is taken whole in its last pass, or not at all when nothing is left to take.
    chosen = F.when(F.col("_end").isNull(), F.col("_rest") > 0).otherwise(
        within | F.coalesce(F.col("_key") == F.col("_filler"), F.lit(False)))
    repeats = (F.col("_epochs") + chosen.cast("int")).cast("int")
    added = ("size", "source_size", "target", "repeats", "taken")
    return (docs.select(*[c for c in docs.columns if c not in added], words(F.col("text")).alias("size"), key.alias("_key"))
                .withColumn("_bucket", bucket)
                .join(F.broadcast(final) if small else final, same)
                .withColumn("repeats", repeats).withColumn("taken", F.col("size") * F.col("repeats"))
                .drop("_key", "_bucket", "_name", "_epochs", "_rest", "_end", "_cut", "_filler"))


def repeated(mix: DataFrame) -> DataFrame:
    """The mix as rows: each document as often as the mix takes it."""
    return mix.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).drop("_copy")
