"""Quality rules on repetition: how much of a text lies in repeated word runs and repeated lines.

The words of a text are hashed once; runs of several lengths get rolling hashes from those, whole texts at a time in
numpy. A run that occurs again marks all its words, and the marked words' characters are counted, so overlapping runs
do not count twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest allowed share of characters in runs of so many words that repeat an earlier run.
MOST_REPEATED = {5: 0.35, 8: 0.30, 12: 0.25}
# Largest allowed share of characters in lines that repeat an earlier line.
MOST_IN_LINES = 0.25
# Most symbols per word.
MOST_SYMBOLS = 0.25
LEAST_WORDS = 50

_SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "repeated_share double, line_share double, base_failed boolean, kept boolean")


def repeated_words(words: np.ndarray, length: int, first: bool = False) -> np.ndarray:
    """Which words lie in a run of ``length`` words that repeats an earlier one, or with ``first`` is repeated later.

    ``words`` holds the words' hashes.
    """
    marked = np.zeros(len(words), bool)
    runs = len(words) - length + 1
    if runs < 2:
        return marked
    rolling = words[:runs].copy()
    for k in range(1, length):
        rolling = rolling * _MIX + words[k:runs + k]
    order = np.argsort(rolling, kind="stable")
    ordered = rolling[order]
    same = ordered[1:] == ordered[:-1]
    if same.any():
        twice = np.zeros(runs, bool)
        twice[order[1:][same]] = True
        if first:
            twice[order[:-1][same]] = True
        edges = np.zeros(len(words) + 1, np.int64)
        edges[:runs] += twice
        edges[length:length + runs] -= twice
        marked = np.cumsum(edges[:-1]) > 0
    return marked


def figures(text: str | None) -> tuple:
    """The figures of one text, in the order of ``repetition``."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return 0, 0, sum(map(raw.count, (bytes([c]) for c in _SYMBOLS))), 0, 0, 0.0, 0.0, True, False
    # Bytes that continue a character do not count.
    starts = np.frombuffer(b"".join(words), np.uint8) & 0xC0 != 0x80
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n))
    reached = np.cumsum(starts)[ends - 1]
    chars = np.diff(reached, prepend=0)
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64) * _MIX
    total = int(reached[-1])
    repeat_words = int(repeated_words(hashes, 3, first=True).sum())
    # Longer runs repeat only where runs of three words do.
    shares = {k: chars[repeated_words(hashes, k)].sum() / total if repeat_words >= k else 0.0 for k in MOST_REPEATED}
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    again = [line for line in lines if line in seen or seen.add(line)]
    line_share = sum(len(b"".join(line.split()).decode()) for line in again) / total
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    failed = n < LEAST_WORDS or 100 * repeat_words > 50 * n
    kept = (not failed and line_share <= MOST_IN_LINES and symbols <= MOST_SYMBOLS * n
            and all(shares[k] <= most for k, most in MOST_REPEATED.items()))
    return n, total, symbols, len(again), repeat_words, float(max(shares.values())), line_share, failed, kept


def _all_figures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([figures(t) for t in texts], columns=[f.split()[0] for f in _FIELDS.split(", ")])


def repetition(text: Column) -> Column:
    """Repetition figures of each text as a struct.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in runs of three that occur twice or more),
    ``repeated_share`` and ``line_share`` (largest share of characters in repeated runs, and the share in repeated
    lines), ``base_failed`` (under 50 words, or over half of them in repeated runs of three) and ``kept`` (the text
    passes every rule). A null or empty text has no words and fails.
    """
    return F.pandas_udf(_all_figures, _FIELDS)(text)


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with their columns as they are."""
    return docs.withColumn("_figures", repetition(F.col("text"))).filter("_figures.kept").drop("_figures")
