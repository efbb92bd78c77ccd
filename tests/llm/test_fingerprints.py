"""Fingerprints of made-up texts: their likeness against the exact share of common word runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm.fingerprints import BINS, fingerprint, likeness


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def runs(text: str) -> set:
    found = text.lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


def share(one: str, other: str) -> float:
    a, b = runs(one), runs(other)
    return len(a & b) / len(a | b)


def test_likeness_is_near_the_exact_share(spark):
    pairs = []
    for seed in range(60):
        for n in (1, 4, 6, 9, 20, 70, 300, 2000):
            one = words(n, seed)
            pairs += [(" ".join(one), " ".join(one[:n * part // 8] + words(n - n * part // 8, -seed - 1))) for part in (0, 4, 7)]
    found = (spark.createDataFrame(pairs, "one string, other string")
             .select("one", "other", likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))).alias("likeness")).collect())
    errors = [r["likeness"] - share(r["one"], r["other"]) for r in found]
    assert max(map(abs, errors)) < 0.3 and sum(map(abs, errors)) / len(errors) < 0.03
    # The correction leaves no bias.
    assert abs(sum(errors) / len(errors)) < 0.01
    assert all(0 <= r["likeness"] <= 1 for r in found)


def test_odd_texts(spark):
    long_text = " ".join(words(200_000, 3))
    rows = [(None, ""), ("", ""), (" \n\t", ""), ("One  two\n", "one two"), ("a", "A"), (long_text, " " + long_text), ("x" * 400_000, "x" * 400_000)]
    for row in spark.createDataFrame(rows, "one string, other string").select(
            fingerprint(F.col("one")).alias("a"), fingerprint(F.col("other")).alias("b")).select("a", "b", likeness(F.col("a"), F.col("b")).alias("likeness")).collect():
        assert row["a"] == row["b"] and len(row["a"]) in (0, BINS) and row["likeness"] == 1
    unlike = spark.range(1).select(likeness(fingerprint(F.lit("")), fingerprint(F.lit("a"))).alias("x")).first()["x"]
    assert unlike == 0
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).count() == 0


@pytest.mark.parametrize("text", ["a b c d e f", "one two three"])
def test_equal_texts_agree_wherever_they_are(spark, text):
    assert spark.createDataFrame([(text,)] * 40, "text string").repartition(7).select(fingerprint(F.col("text"))).distinct().count() == 1
