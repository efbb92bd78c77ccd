"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Each kind has a strict pattern with a check (digit counts, a checksum, number ranges); what passes is always a span.
Generators then propose looser, overlapping candidates: addresses spelled with "at" and "dot", phone numbers without a
country code, cards and phone numbers next to other numbers. Gradient-boosted trees judge these by form and context.
They learn from matches that the checks decide and from made-up numbers in the forms in which phone numbers, cards,
dates, amounts and the like are written, since no check can tell those apart. A threshold, set for a given precision on
candidates left out of learning, selects spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import sample_per_class

KINDS = ("email", "ip", "card", "phone")
# Texts with a digit or an at sign that the trees learn on.
LEARN_TEXTS = 20_000
ROUNDS, RATE, PRECISION = 150, 0.3, 0.99

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits: if one could, one would start before it.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# No mail name has over 64 characters, and no part of a domain over 63.
_SPELLED = re.compile(r"\b[\w.+-]{1,64}(?: at [\w-]{1,63}(?: dot [A-Za-z]{2,63})+|\s?(?:@|\(at\)|\[at\])\s?"
                      r"[\w-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\])[A-Za-z]{2,63})+)\b")
# Digits that touch a letter belong to a code word, not to a number.
_GROUP = re.compile(r"(?:(?<![A-Za-z0-9_])\+)?\(?(?<![A-Za-z0-9_])[0-9]++\)?(?![A-Za-z_])")
_GAP = re.compile(r"[\x20./-]{0,3}")
# What stands between a number and the next, the closest join last.
_JOINS = " /.-"
_DATE = re.compile(r"(?<![0-9])(?:(?:1[5-9]|20)[0-9]{2}([./-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
                   r"|(?:0?[1-9]|[12][0-9]|3[01])([./-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:1[5-9]|20)[0-9]{2}"
                   r"|(?:1[5-9]|20)[0-9]{2}\x20?[-/]\x20?(?:1[5-9]|20)[0-9]{2})(?![0-9])")
_AMOUNT = re.compile(r"[1-9][0-9]{0,2}([\x20.])[0-9]{3}(?:\1[0-9]{3})*|[0-9]+\.[0-9]+")
_NAMED = re.compile(r"(?i)(?:phone|phone number|tel|tel[eé]fono|t[eé]l[eé]phone|telefon|mobile?|m[oó]vil|handy|cell|fax|call|"
                    r"whatsapp|sms|text)[.:\s]*$")

# How numbers are written; # is any digit. Those in the second lists are of other kinds, or parts of longer numbers.
_PHONE_FORMS = ("(###) ###-####", "(###)###-####", "###-###-####", "### ### ####", "###.###.####", "1-###-###-####", "1 (###) ###-####",
                "0##/#######", "0###/######", "0##/########", "0## #######", "0#### ######", "0## ########", "0### ### ####", "0##-#######",
                "(0##) #######", "0# ## ## ## ##", "0#-##-##-##-##", "0## ### ## ##", "6## ## ## ##", "00## ## #######", "00# ### ### ####", "00## ## ### ## ##", "00## ### ### ###", "00## # ## ## ## ##", "+# (###) ###-####",
                "+## ## #######", "+###########")
_NAMED_FORMS = ("##########", "0##########", "###-####", "### ####", "#### ####", "## ## ## ##", "### ### ###", "### ## ## ##", "########")
_OTHER_FORMS = ("20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "19##-20##", "2#.###.###", "1 ### ###", "### ### ###", "##.#######", "###.####",
                "###.##.###.##", "##.###.##.###", "###.###.###.###", "#### #### ####", "#### ####", "## ## ## ##", "# # # # # # # #", "# # # # # ## ## ##", "# # # ## ## ##",
                "2 ###-###-####", "7 (###) ###-####", "20## (###) ###-####", "1# ###-###-####", "2# 0##/#######",
                "## ### # ## ####", "978-#-###-#####-#", "###-##-####", "#######-##", "####-#####", "###-#### ###-####", "20## ### ####",
                "#######", "########", "#########", "##########", "############", "#############")
_PART_FORMS = ("#### ####", "#### #### ####", "####-####", "####-####-####", "# # # # # # ## ##",
               "# # # # # # # ##", "# # # # ## ##", "## ## ## ## ## ##")
_EMAIL_FORMS = ("ann## at mail dot com", "b.lee# at post dot example dot org", "ann(at)mail(dot)com", "lee## [at] mail [dot] org", "ann# @ mail.com")
_CARD_FORMS = ("################", "#### #### #### ####", "####-####-####-####", "###############", "#### ###### #####", "##############",
               "#### ###### ####", "###################", "#### #### #### #### ###")
_NO_CARD_FORMS = ("# ################", "## ################", "### ################", "# #### #### #### ####", "## #### #### #### ####",
                  "### #### #### ####", "#### #### #### #### #", "#### #### #### #### ##", "## ## ## ## ## ## ##", "################ #",
                  "################ ##", "### ### ### ### ###", "###-###-#### ####")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from the at sign so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """``(start, kind, end)`` of the matches that pass their kind's check, and of those that fail it."""
    good, bad = [], []
    if not text:
        return good, bad
    if "@" in text:
        good += [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            fits = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
            (good if fits else bad).append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            (good if 14 <= len(digits) <= 19 and _passes_luhn(digits) else bad).append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            (good if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15 else bad).append((m.start(), 3, m.end()))
    return sorted(good), sorted(bad)


def _numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Neighbouring groups of digits that together may be a card or a phone number; all ways to part a row of numbers."""
    groups = [(m.start(), m.end(), m[0].strip("+()")) for m in _GROUP.finditer(text)]
    for i, (start, _, digits) in enumerate(groups):
        plus = text[start] == "+"
        for j in range(i, len(groups)):
            if j > i:
                if text[groups[j][0]] == "+" or not _GAP.fullmatch(text, groups[j - 1][1], groups[j][0]):
                    break
                digits += groups[j][2]
            if len(digits) > 19:
                break
            if (10 if plus else 7) <= len(digits) <= 15:
                yield start, 3, groups[j][1]
            if not plus and len(digits) >= 14 and _passes_luhn(digits):
                yield start, 2, groups[j][1]


def candidates(text: str) -> list[tuple]:
    """Looser, overlapping ``(start, kind, end)`` besides the strict matches."""
    found = set()
    if " at " in text or "(at)" in text or "[at]" in text or "@" in text:
        found |= {(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)}
    if _DIGIT.search(text):
        found |= set(_numbers(text))
    return sorted(found)


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    span, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 2]
    groups = re.findall("[0-9]+", span)
    sizes = list(map(len, groups)) or [0]
    return [kind == 0, kind == 1, kind == 2, min(len(span), 60), sum(sizes), len(groups), max(sizes), min(sizes), sizes.count(1),
            span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("/"), span[:1] == "+",
            sizes[0], sizes[-1], bool(groups) and groups[0][0] == "0", bool(_DATE.search(span)), bool(_AMOUNT.fullmatch(span)),
            bool(_NAMED.search(before)), _JOINS.find(before[-1:]) + 1 if before[-2:-1].isdigit() else 0, _JOINS.find(after[:1]) + 1 if after[1:].isdigit() else 0,
            before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in tuple("=\"'#/_$"), sum(map(str.isalpha, span))]


def _examples() -> Iterator[tuple[bool, list[float]]]:
    """Made-up numbers in their usual forms, with whether they are what their kind says."""
    draw = np.random.default_rng(0)
    plain, named = ("", "and ", "is: ", "(", "the, "), ("tel. ", "phone: ", "call ", "Telefon ")
    beside = ("no 2 ", "in 2024 ", "at 2024-01-15 ", "212-555-0147 ", "or 555-0147/")
    forms = [(_PHONE_FORMS, 3, True, plain + beside + named + beside), (_NAMED_FORMS, 3, True, named), (_OTHER_FORMS, 3, False, plain),
             (_PART_FORMS, 3, False, ("4111 ", "4111-")),
             (_EMAIL_FORMS, 0, True, plain),
             (_CARD_FORMS, 2, True, plain + beside), (_NO_CARD_FORMS, 2, False, plain)]
    for written, kind, good, places in forms:
        for form in written:
            for i in range(40):
                number = re.sub("#", lambda _: str(draw.integers(1, 10)), form)
                before, after = places[i % len(places)], ("", " or", " 212-555-0148" if good else ".", "/030/1234567" if kind == 3 and good else ", so")[i // 2 % 4]
                yield good, _features(before + number + after, len(before), kind, len(before + number))
                # What a dash or dot joins to more digits is a part of a number.
                if kind == 3 and good:
                    dash = "-."[i // 2 % 2]
                    first, last = (before + "212" + dash, after) if i % 2 else (before, dash + "0147")
                    yield False, _features(first + number + last, len(first), kind, len(first + number))



@dataclass
class SpanModel:
    """Boosted trees of two levels: for each, three (feature, limit) tests and four leaf values."""

    trees: list[tuple] = field(default_factory=list)
    start: float = 0.0
    threshold: float = float("inf")

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for (f, t), (lf, lt), (rf, rt), leaves in self.trees:
            right = x[:, f] > t
            second = np.where(right, x[:, rf] > rt, x[:, lf] > lt)
            total += leaves[2 * right + second]
        return total

    def spans(self, text: str | None) -> tuple[list[tuple], list[tuple]]:
        """The strict spans, and those the model adds: they overlap neither the strict spans nor each other."""
        good, _ = strict_spans(text)
        if not text or self.threshold == float("inf"):
            return good, []
        taken, added = bytearray(len(text)), []
        for start, _, end in good:
            taken[start:end] = b"\1" * (end - start)
        loose = [c for c in candidates(text) if taken.find(1, c[0], c[2]) < 0]
        if loose:
            scores = self.score(np.array([_features(text, *c) for c in loose], float))
            likely = [c for c, score in zip(loose, scores) if score >= self.threshold]
            # The longest first, so that no part of a number is left.
            for start, kind, end in sorted(likely, key=lambda c: (c[0] - c[2], c)):
                if taken.find(1, start, end) < 0:
                    added.append((start, kind, end))
                    taken[start:end] = b"\1" * (end - start)
        return good, added


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    best, split = -1.0, (0, np.inf)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        values, g, h = x[order, f], np.cumsum(slope[order]), np.cumsum(curve[order])
        ends = np.flatnonzero(values[1:] > values[:-1])
        if len(ends):
            gain = g[ends]**2 / (h[ends] + 1) + (g[-1] - g[ends])**2 / (h[-1] - h[ends] + 1)
            if gain.max() > best:
                best, split = gain.max(), (f, float(values[ends[gain.argmax()]]))
    return split


def fit(x: np.ndarray, truth: np.ndarray) -> SpanModel:
    """Boost on four rows in five and set the threshold on the rest; with one class only, nothing is ever added."""
    model = SpanModel()
    if len(x) < 20 or truth.all() or not truth.any():
        return model
    aside = np.arange(len(x)) % 5 == 0
    learn, goal = x[~aside], truth[~aside]
    model.start = float(np.log((goal.mean() + 1e-3) / (1 - goal.mean() + 1e-3)))
    total = np.full(len(learn), model.start)
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - goal, chance * (1 - chance)
        first = _best_split(learn, slope, curve)
        right = learn[:, first[0]] > first[1]
        sides = [_best_split(learn[s], slope[s], curve[s]) if s.any() else (0, np.inf) for s in (~right, right)]
        second = np.where(right, learn[:, sides[1][0]] > sides[1][1], learn[:, sides[0][0]] > sides[0][1])
        leaf = 2 * right + second
        leaves = -RATE * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
        model.trees.append((first, *sides, leaves))
        total += leaves[leaf]
    scores = model.score(x[aside])
    order = np.argsort(-scores)
    precision = np.cumsum(truth[aside][order]) / np.arange(1, len(order) + 1)
    # Equal scores stand or fall together.
    last = np.append(np.diff(scores[order]) != 0, True)
    if (enough := np.flatnonzero((precision >= PRECISION) & last)).size:
        model.threshold = max(float(scores[order][enough[-1]]), 0.0)
    return model


def learn(docs: DataFrame) -> SpanModel:
    """Learn from what the strict checks decide in a bounded sample of ``docs``, and from made-up numbers.

    Failed cards teach nothing: their digits may be a phone number, or a card beside another number.
    """
    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                good, bad = strict_spans(text)
                out += [(True, _features(text, *c)) for c in good] + [(False, _features(text, *c)) for c in bad if c[1] == 1]
            # Typed, since a batch may decide nothing.
            yield pd.DataFrame({"good": pd.Series([g for g, _ in out], dtype=bool), "x": pd.Series([list(map(float, x)) for _, x in out], dtype=object)})

    texts = docs.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "text", F.lit(0).alias("_all"))
    found = sample_per_class(texts, "_all", "doc_id", LEARN_TEXTS).select("text").mapInPandas(decided, "good boolean, x array<double>").toPandas()
    made_up = list(_examples())
    x = np.array(found["x"].tolist() + [features for _, features in made_up], float)
    good = np.append(found["good"].to_numpy(float), [good for good, _ in made_up])
    # In an order that follows from the rows alone.
    order = np.random.default_rng(0).permutation(len(x))
    rows = np.lexsort((good, *x.T))[order]
    return fit(x[rows], good[rows])


def personal_spans(text: Column, model: SpanModel) -> Column:
    """The spans of each text as a struct of two arrays, ``strict`` and ``added``, of ``start``, ``kind`` and ``end``.

    Offsets count characters; ``end`` is exclusive and ``kind`` is a place in ``KINDS``. Arrays are in order. A null
    text has no spans.
    """
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [model.spans(t) for t in texts]
        as_rows = [[[dict(zip(("start", "kind", "end"), s)) for s in sorted(spans)] for spans in row] for row in rows]
        return pd.DataFrame(as_rows, columns=["strict", "added"])

    span = "array<struct<start: int, kind: int, end: int>>"
    return F.pandas_udf(find, f"strict {span}, added {span}")(text)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of its ``text`` replaced by the kind in brackets, as in ``[email]``."""
    def replace(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = sorted(s for part in model.spans(text) for s in part)
            pieces, done = [], 0
            for start, kind, end in spans:
                if start >= done:
                    pieces += [text[done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            out.append(None if text is None else "".join(pieces) + text[done:])
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", F.pandas_udf(replace, "string")("text"))
