"""Spelling variants of made-up words against a search by deleted letters."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tarmac.llm import spelling


def near_by_hand(words: list[str]) -> dict[str, set[str]]:
    gaps, near = defaultdict(set), {w: set() for w in words}
    for word in words:
        for i in range(len(word)):
            gaps[word[:i], word[i + 1:]].add(word)
            if (shorter := word[:i] + word[i + 1:]) in near:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    return near


def by_hand(counts: dict[str, int], times: int = 5) -> set[tuple]:
    near, forms = near_by_hand(list(counts)), {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts[forms[w]] if forms[w] else None) for w in counts}


def made_up(seed: int) -> dict[str, int]:
    """Words with their one-letter slips, anagrams, accents, a very long word and ties."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeinrstéñ", k=draw.randint(2, 9))) for _ in range(150)]
    words += ["".join(draw.sample("abcdefg", 7)) for _ in range(120)] + ["x" * 2_000, "x" * 2_001, "y" + "x" * 2_000]
    for word in list(words):
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + "q" + word[at + 1:]]
    return {w: 5 ** draw.randint(0, 6) for w in words if w}


@pytest.mark.parametrize("sizes", [{}, {"LEAF_WORDS": 100, "TASK_WORDS": 60, "SAMPLE_WORDS": 500, "LETTERS_AT_ONCE": 500}], ids=["large leaves", "small leaves"])
def test_variants_equal_a_search_by_deleted_letters(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(spelling, name, value)
    counts = made_up(len(sizes))
    words = spark.createDataFrame([(n, "other", w) for w, n in counts.items()], "n long, form string, word string").repartition(6)
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == by_hand(counts)


def test_chains_end_at_their_last_form(spark):
    counts = {"a" * (i + 1): 6 ** i for i in range(20)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r["root"] for r in spelling.spelling_variants(words).collect()} == {"a" * 20}


def test_word_counts(spark):
    texts = [None, "", "Letter lettER, été-Écoles écoles letter42letterĀletter", "longer " * 9, "short " * 9]
    docs = spark.createDataFrame([(t, t) for t in texts], "text string, word string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == dict(Counter({"letter": 5, "longer": 9}))
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
