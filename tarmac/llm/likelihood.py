"""Log-probability of texts under a unigram model with a subword lattice.

A word is drawn whole, by its share of the learning texts, or spelled from subwords. How often words are spelled is
the share of words seen once. A spelling sums over every way to segment the word into the pieces of an existing
vocabulary, by a forward recursion over log-probabilities. The vocabulary's own scores are the starting point; one
expectation step over the distinct words of the learning texts fits them to the corpus.

Word counts cover all texts and stay distributed. The most frequent words, up to a fixed number, are sent to the
tasks that read the texts; the rare rest is looked up by a join, in which no word can be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import save

# Words sent to the tasks, none longer than so many bytes: this bounds what is broadcast.
FREQUENT_WORDS, FREQUENT_BYTES = 200_000, 64
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 200_000
SMOOTH = 0.1

# Stands for the end of a text among the words; no word holds a space.
END = b" "
_START, _STOP = "▁", ""
_NEVER = float("-inf")
_FACTOR = 0x9E3779B97F4A7C15
# Code points from which UTF-8 takes one more byte.
_BYTE_LIMITS = np.array([0x80, 0x800, 0x10000], np.uint64)


def vocabulary_scores(model: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece model's lower-case pieces.

    The pieces' scores are ranks or log-probabilities; ranks are read as a Zipf distribution.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    scores = {p: pieces.get_score(i) for i in usable if (p := pieces.id_to_piece(i)).lower() == p}
    if scores and min(scores.values()) < -1000:
        scores = {p: -log(10 - s) for p, s in scores.items()}
    total = log(sum(map(exp, scores.values())) or 1.0)
    return {p: s - total - 0.1 for p, s in scores.items()} | {_STOP: log(0.1)}


class Lattice:
    """All segmentations of many words at once into scored pieces.

    Words of similar length share a matrix of characters, one row each. Every substring is looked up by its rolling
    hash; a character that is no piece costs by its bytes, so each word has a segmentation.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.pieces = [p for p in scores if p != _STOP]
        self.longest = max(map(len, self.pieces), default=1)
        hashes = np.array([self._hash(p) for p in self.pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.scores = np.array([scores[self.pieces[i]] for i in self.order] + [_NEVER])
        self.stop = scores[_STOP]

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * _FACTOR + ord(char) + 1) % 2**64
        return value

    def _groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row numbers, lengths and characters of the words, those of similar length together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        widths = np.ceil(1.4 ** np.ceil(np.log(lengths) / log(1.4) - 1e-9)).astype(int)
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for rows in np.array_split(own, max(1, len(own) * int(width) // 400_000)):
                text = "".join((_START + words[i]).ljust(width, "\0") for i in rows)
                yield rows, lengths[rows], np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), width).astype(np.uint64)

    def _arcs(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, piece number and score of every substring that is a piece in some row."""
        width = chars.shape[1]
        bytes_of = np.searchsorted(_BYTE_LIMITS, chars, side="right") + 1
        for i in range(width):
            value = np.zeros(len(chars), np.uint64)
            for j in range(i + 1, min(width, i + self.longest) + 1):
                value = value * np.uint64(_FACTOR) + chars[:, j - 1] + np.uint64(1)
                at = np.searchsorted(self.hashes[:-1], value)
                at[self.hashes[at] != value] = len(self.pieces)
                score = self.scores[at]
                if j == i + 1:
                    score = np.where(at == len(self.pieces), -9.0 - 5.5 * bytes_of[:, i], score)
                elif not (at < len(self.pieces)).any():
                    continue
                yield i, j, at, score

    def spell(self, words: list[str]) -> np.ndarray:
        """Natural log of the probability of spelling each word, summed over all segmentations."""
        out = np.empty(len(words))
        for rows, lengths, chars in self._groups(words):
            reach = np.full((chars.shape[1] + 1, len(rows)), _NEVER)
            reach[0] = 0
            for i, j, _, score in self._arcs(chars):
                reach[j] = np.logaddexp(reach[j], reach[i] + score)
            out[rows] = reach[lengths, np.arange(len(rows))] + self.stop
        return out

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is used in the words, weighted by the probability of each segmentation."""
        used = np.zeros(len(self.pieces) + 1)
        for rows, lengths, chars in self._groups(words):
            arcs, each = list(self._arcs(chars)), np.arange(len(rows))
            reach, rest = (np.full((chars.shape[1] + 1, len(rows)), _NEVER) for _ in range(2))
            reach[0], rest[lengths, each] = 0, 0
            for i, j, _, score in arcs:
                reach[j] = np.logaddexp(reach[j], reach[i] + score)
            for i, j, at, score in reversed(arcs):
                rest[i] = np.logaddexp(rest[i], rest[j] + score)
            ways = reach[lengths, each]
            for i, j, at, score in arcs:
                used += np.bincount(at, np.exp(reach[i] + score + rest[j] - ways), len(used))
        return used[:-1]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    learned, others = Counter(), Counter()

    def hand_on() -> Iterator[pd.DataFrame]:
        for counts, learns in ((learned, True), (others, False)):
            if counts:
                n = np.fromiter(counts.values(), np.int64, len(counts))
                yield pd.DataFrame({"word": list(counts), "learned": n if learns else 0 * n, "found": n})
                counts.clear()

    for batch in batches:
        for text, learns in zip(batch["text"], batch["learn"]):
            counts = learned if learns else others
            counts.update(_words(text))
            counts[END] += 1
            if len(counts) > COUNTED_WORDS:
                yield from hand_on()
    yield from hand_on()


def text_likelihoods(docs: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``); the model learns from the rows where ``learn`` holds.

    Words are lower-cased (A to Z) and split at ASCII white space; each text ends with an end mark, which counts as a
    token. ``vocabulary`` is the path of a SentencePiece model. Returns per row:

    - ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens the learning texts hold), ``train_tokens`` (theirs);
    - ``base_score``: log10-probability by smoothed word counts alone, all unseen words being alike;
    - ``score``: the model's log10-probability of the text.

    A null text counts as empty. Repeated rows are scored each. An empty table gives an empty result; without learning
    texts, every word is spelled by the vocabulary's own scores.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = save(docs.select("text", "learn").mapInPandas(_count, "word binary, learned long, found long")
                       .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("found").alias("found")), "likelihood-counts")
    total, distinct, once = counted.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.count_if(F.col("learned") == 1)).first()
    total = total or 0
    spelled = min(max((once + 1) / (total + 2), 1e-6), 1.0) if total else 1.0
    start = vocabulary_scores(vocabulary)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(start)
        used, words = np.zeros(len(lattice.pieces)), 0
        for batch in batches:
            used += lattice.expected([w.decode() for w in batch["word"]])
            words += len(batch)
        yield pd.DataFrame({"piece": [*(lattice.pieces[i] for i in lattice.order), _STOP], "count": [*used, words]})

    # One row per piece of the vocabulary at most.
    pieces = (counted.filter((F.col("learned") > 0) & (F.col("word") != F.lit(END))).select("word")
                     .mapInPandas(expect, "piece string, count double").groupBy("piece").agg(F.sum("count").alias("count")).toPandas())
    used = dict(zip(pieces["piece"], pieces["count"]))
    weight = sum(used.values()) + SMOOTH * len(start)
    scores = {p: log((used.get(p, 0.0) + SMOOTH) / weight) for p in start} if used else start

    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(scores)
        for batch in batches:
            share = (1 - spelled) * batch["learned"].to_numpy() / max(total, 1)
            whole = np.log(share, out=np.full(len(batch), _NEVER), where=share > 0)
            # The end mark is never spelled; unseen, it counts as one more word.
            spelt = np.where(batch["word"] == END, -log(total + 2), lattice.spell([w.decode() for w in batch["word"]]))
            yield batch.assign(chance=np.logaddexp(whole, log(spelled) + spelt) / log(10))

    words = save(counted.mapInPandas(probability, "word binary, learned long, found long, chance double"), "likelihood-words")
    known = (words.filter(F.length("word") <= FREQUENT_BYTES).orderBy(F.col("found").desc(), "word").limit(FREQUENT_WORDS)
                  .toPandas())
    smoothed = SMOOTH / (total + SMOOTH * (distinct + 1)) if total else SMOOTH / (SMOOTH * (distinct + 1))
    base = np.append(np.log10((known["learned"] / SMOOTH + 1) * smoothed), 0.0)
    chance, seen = np.append(known["chance"], 0.0), np.append(known["learned"] > 0, False)
    places = dict(zip(known["word"], range(len(known))))
    sent = docs.sparkSession.sparkContext.broadcast((places, base, chance, seen))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, base, chance, seen = sent.value
        find, row = places.get, TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = _words(text)
                words.append(END)
                at = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
                rare = Counter(words[i] for i in np.flatnonzero(at < 0))
                out.append((row, len(words), int(seen[at].sum()), base[at].sum(), chance[at].sum(), list(rare), list(rare.values())))
                row += 1
            found = pd.DataFrame(out, columns=["_row", "n_tokens", "_known", "_base", "_chance", "_words", "_times"])
            yield pd.concat([batch[["doc_id", "learn"]].reset_index(drop=True), found], axis=1)

    texts = save(docs.mapInPandas(add_up, f"doc_id {dict(docs.dtypes)['doc_id']}, learn boolean, _row long, n_tokens long, _known long, "
                                          "_base double, _chance double, _words array<binary>, _times array<long>"), "likelihood-texts")
    rare = texts.select("_row", F.explode(F.arrays_zip("_words", "_times")).alias("_rare")).select("_row", F.col("_rare._words").alias("word"), "_rare._times")
    by_row = (rare.join(words, "word").groupBy("_row").agg(
        F.sum(F.when(F.col("learned") > 0, F.col("_times")).otherwise(0)).alias("_more_known"),
        F.sum(F.col("_times") * F.log10((F.col("learned") / SMOOTH + 1) * F.lit(float(smoothed)))).alias("_more_base"),
        F.sum(F.col("_times") * F.col("chance")).alias("_more_chance")))
    plus = {n: F.col(a) + F.coalesce(b, F.lit(0)) for n, a, b in (("n_known", "_known", "_more_known"), ("base_score", "_base", "_more_base"), ("score", "_chance", "_more_chance"))}
    return (texts.select("doc_id", "learn", "_row", "n_tokens", "_known", "_base", "_chance").join(by_row, "_row", "left")
                 .select("doc_id", "learn", "n_tokens", plus["n_known"].alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                         plus["base_score"].alias("base_score"), plus["score"].alias("score")))
