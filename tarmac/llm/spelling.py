"""Spelling variants: words one edit apart, and the common form that a rare one most likely stands for.

Each word is a vector: its length and how often each letter occurs in it. One edit moves that vector little: a replaced
letter lowers one count and raises another, an inserted one raises one count. So the words near a given word lie in a
small range around its vector, and a k-d tree over the vectors is searched for words of the same length and for those
one letter longer; boxes out of reach are pruned. What the ranges hold is then compared letter by letter.

A tree grown on a sample of the words deals all of them out to tasks. Each task grows a finer tree over its own words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import save

# Letters share a count when their code points have the same remainder: that brings words closer, never apart.
COUNTS = 32
# The dealing tree: words it is grown on, words meant for a leaf, and the most that one task compares with.
SAMPLE_WORDS, LEAF_WORDS, TASK_WORDS = 200_000, 3_000, 12_000
# Words in a leaf of a task's own tree, and letters compared at once.
FINE_LEAF, LETTERS_AT_ONCE = 12, 4_000_000
# A form is at least so many times as frequent as its variant. Chains of forms thus have under 32 steps.
TIMES = 5
JUMPS = 5

Tree = tuple[int, int, "Tree", "Tree"] | int


def word_counts(docs: DataFrame, text: str = "text", chars: int = 6, count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``chars`` letters that occur ``count`` times or more in ``docs``.

    A word is a run of the characters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case. Null texts have none.
    """
    import re

    run = re.compile(f"[a-zÀ-ÿ]{{{chars},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch["text"]:
                # Bytes change case for A-Z alone.
                found.update(run.findall((value or "").encode().lower().decode()))
            if found:
                yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    words = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= count)


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def vectors(words: list[str]) -> np.ndarray:
    """Each word's length, then its letter counts."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) % COUNTS
    places = np.repeat(np.arange(len(words)), lengths) * COUNTS + points
    counts = np.bincount(places, minlength=len(words) * COUNTS).reshape(len(words), COUNTS)
    return np.column_stack([lengths, counts]).astype(np.int32)


def grow(points: np.ndarray, leaf: int) -> tuple[Tree, int]:
    """A k-d tree over ``points`` with about ``leaf`` of them in a leaf, and its number of leaves, which it numbers.

    Inner nodes are (dimension, largest value on the left, left, right). Equal points stay together.
    """
    leaves = 0

    def node(rows: np.ndarray) -> Tree:
        nonlocal leaves
        if len(rows) > leaf:
            spread = rows.var(axis=0)
            dimension = int(spread.argmax())
            if spread[dimension] > 0:
                values = rows[:, dimension]
                most = min(int(np.median(values)), int(values.max()) - 1)
                return dimension, most, node(rows[values <= most]), node(rows[values > most])
        leaves += 1
        return leaves - 1

    return node(points), leaves


def reach(tree: Tree, points: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's row and a leaf that the point gets to when ``more`` counts rise and ``less`` counts fall by one."""
    rows, leaves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    todo = [(tree, np.arange(len(points)), points, np.full(len(points), more), np.full(len(points), less))]
    while todo:
        node, at, here, up, down = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            rows.append(at)
            leaves.append(np.full(len(at), node))
            continue
        dimension, most, left, right = node
        values = here[:, dimension]
        for side, own, crossing, step in ((left, values <= most, (values == most + 1) & (down > 0), -1),
                                          (right, values > most, (values == most) & (up > 0), 1)):
            # The length is fixed by the search; only letter counts may move.
            go = own | crossing if dimension else own
            moved, crossed = here[go], crossing[go] & (dimension > 0)
            moved[crossed, dimension] += step
            todo.append((side, at[go], moved, up[go] - (crossed if step > 0 else 0), down[go] - (crossed if step < 0 else 0)))
    return np.concatenate(rows), np.concatenate(leaves)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes its row of ``long`` by one replaced letter or, if that is longer, by one inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def _near(asking: pd.DataFrame, held: pd.DataFrame, longer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asking`` and of ``held`` that are one edit apart; the words held have the same length, or one letter more."""
    points = vectors(list(held["word"]))
    tree, leaves = grow(points, FINE_LEAF)
    own, leaf = reach(tree, points, 0, 0)
    members = np.split(own[np.argsort(leaf, kind="stable")], np.cumsum(np.bincount(leaf, minlength=leaves))[:-1])
    aims = vectors(list(asking["word"]))
    aims[:, 0] += longer
    rows, found = reach(tree, aims, 1, 1 - longer)
    order = np.argsort(found, kind="stable")
    rows, ends = rows[order], np.cumsum(np.bincount(found, minlength=leaves))
    short, long = letters(list(asking["word"])), letters(list(held["word"]))
    for inside, start, end in zip(members, np.concatenate([[0], ends[:-1]]), ends):
        step = max(1, LETTERS_AT_ONCE // (long.shape[1] * len(inside)))
        for at in range(start, end, step):
            some = rows[at:min(end, at + step)]
            one, other = np.repeat(some, len(inside)), np.tile(inside, len(some))
            good = one_edit(short[one], long[other])
            yield one[good], other[good]


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """All near words among those that a leaf holds and those that reach it, in both directions."""
    size = group["word"].str.len()
    held = group["search"] < 0
    found = []
    for length in size[held].unique():
        inside = group[held & (size == length)]
        for longer in (0, 1):
            asking = group[(group["search"] == longer) & (size == length - longer)]
            pairs = list(_near(asking, inside, longer)) if len(asking) else []
            if pairs:
                one, other = asking.iloc[np.concatenate([p[0] for p in pairs])], inside.iloc[np.concatenate([p[1] for p in pairs])]
                # Words of one length ask each other; a longer one doesn't ask.
                for a, b in ((one, other), (other, one))[:1 + longer]:
                    found.append(pd.DataFrame({"word": a["word"].values, "near": b["word"].values, "near_n": b["n"].values}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": []}, dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` that are one inserted, deleted or replaced letter apart, both ways, and ``near_n``.

    ``words`` has distinct values in ``word`` and their counts in ``n``; it is read several times. The tree that deals
    words out is grown on about ``SAMPLE_WORDS`` of them. A leaf with many words, such as anagrams that no tree can part,
    is dealt to several tasks, and every word that reaches it asks each of them.
    """
    share = SAMPLE_WORDS / max(words.count(), SAMPLE_WORDS)
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)
    sample = [row["word"] for row in words.filter(drawn).select("word").collect()]
    tree, leaves = grow(vectors(sample), max(20, int(LEAF_WORDS * share))) if sample else (0, 1)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            points = vectors(list(batch["word"]))
            for search, more, less in ((-1, 0, 0), (0, 1, 1), (1, 1, 0)):
                aims = points.copy()
                aims[:, 0] += search == 1
                rows, leaf = reach(tree, aims, more, less)
                if len(rows):
                    yield pd.DataFrame({"leaf": leaf, "search": search, "word": batch["word"].values[rows], "n": batch["n"].values[rows]})

    places = save(words.select("word", "n").mapInPandas(placed, "leaf int, search int, word string, n long"), "word-places")
    held = {row["leaf"]: row["count"] for row in places.filter("search < 0").groupBy("leaf").count().collect()}
    parts = F.get(F.array(*(F.lit(held.get(leaf, 0) // TASK_WORDS + 1) for leaf in range(leaves))), F.col("leaf"))
    part = F.when(F.col("search") < 0, F.array(F.pmod(F.xxhash64("word"), parts))).otherwise(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
    return (places.withColumn("part", F.explode(part)).groupBy("leaf", "part")
                  .applyInPandas(_compare, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per row of ``words`` (``word``, distinct and not null, and its count ``n``) with what it may be a variant of.

    - ``form``: its most frequent near word (of equally frequent ones the first by code points), if that has at least
      ``times`` its count, else null;
    - ``root``: where following forms from the word ends; the word itself if it has no form;
    - ``n_near``: how many words are one edit away;
    - ``form_n``: the form's count.

    Other columns are dropped. An empty table gives an empty result.
    """
    words = save(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("_less"), F.col("near").alias("_near")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    enough = -F.col("_best._less") >= times * F.col("n")
    forms = save(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("_best._near")).alias("form"), F.when(enough, -F.col("_best._less")).alias("form_n")), "forms")
    # Each jump doubles the steps that a link spans.
    links = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(JUMPS):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = save(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return (forms.join(links, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
