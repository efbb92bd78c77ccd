"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all learning texts. The weights are learned on a bounded sample per language with
follow-the-regularised-leader steps, whose elastic-net penalty leaves most of them at zero, and one temperature then
turns the scores into probabilities that match the accuracy on texts set aside from the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import sample_per_class

# Hashed n-grams of one to three characters.
SLOTS_BITS = 14
SLOTS = 1 << SLOTS_BITS
# Texts per language the weights are learned on.
LEARN_PER_LANGUAGE = 1000
PASSES = 3
RATE, SMOOTH, SPARSE, SHRINK = 0.5, 1.0, 0.02, 0.001
UNKNOWN = "und"

_MIX = np.uint32(2654435761)


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed n-grams, in lower case; digits and ASCII punctuation count as spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
    slots, rolled = [], np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        rolled = (rolled[:len(codes) - n] if n == 0 else rolled[:-1]) * _MIX + codes[n:] + np.uint32(n)
        slots.append((rolled * _MIX) >> np.uint32(32 - SLOTS_BITS))
    return np.bincount(np.concatenate(slots), minlength=SLOTS) if slots else np.zeros(SLOTS, int)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights per language and slot, the slots' inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.rarity[slots]
        return values / max(np.sqrt(values @ values), 1e-9)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        odds = np.exp((scores - scores.max(axis=-1, keepdims=True)) / self.temperature)
        return odds / odds.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        counts = gram_counts(text)
        slots = np.flatnonzero(counts)
        chances = self.probabilities(self.weights[:, slots] @ self.features(slots, counts[slots]))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += gram_counts(text) > 0
    yield pd.DataFrame({"slot": np.arange(SLOTS), "count": total})


def _sparse_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [gram_counts(t) for t in batch["text"]]
        slots = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "lang": batch["lang"],
                            "slots": [s.astype("<u2").tobytes() for s in slots],
                            "counts": [np.minimum(c[s], 65535).astype("<u2").tobytes() for c, s in zip(counts, slots)]})


def _weights(state: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    pull, squares = state
    active = np.abs(pull) > SPARSE
    return np.where(active, (np.sign(pull) * SPARSE - pull) / ((SMOOTH + np.sqrt(squares)) / RATE + SHRINK), 0.0)


def learn(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a null or letterless text or a null ``lang`` are left out.

    Without any row left, the model predicts ``UNKNOWN`` for every text.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sums = labelled.select("text").mapInPandas(_document_frequencies, "slot int, count long").groupBy("slot").agg(F.sum("count").alias("count"))
    frequencies = np.zeros(SLOTS)
    for slot, count in sums.collect():
        frequencies[slot] = count
    rarity = np.log((1 + frequencies.max()) / (1 + frequencies)) + 0.1
    # In an order that follows from the rows alone.
    sample = (sample_per_class(labelled, "lang", "doc_id", LEARN_PER_LANGUAGE)
              .mapInPandas(_sparse_counts, "doc_id string, lang string, slots binary, counts binary").toPandas())
    sample = sample.sort_values(["doc_id", "lang", "slots"]).sample(frac=1, random_state=0)
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, np.zeros((len(languages), SLOTS)), rarity)
    if not languages:
        return model
    texts = [(s := np.frombuffer(row.slots, "<u2").astype(int), model.features(s, np.frombuffer(row.counts, "<u2")))
             for row in sample.itertuples()]
    truth = np.searchsorted(languages, sample["lang"])
    aside = max(1, len(texts) // 5) if len(texts) > 4 else 0
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(PASSES):
        for (slots, values), label in zip(texts[aside:], truth[aside:]):
            own = pull[:, slots], squares[:, slots]
            now = _weights(own)
            error = model.probabilities(now @ values)
            error[label] -= 1
            step = np.outer(error, values)
            pull[:, slots] = own[0] + step - (np.sqrt(own[1] + step**2) - np.sqrt(own[1])) / RATE * now
            squares[:, slots] = own[1] + step**2
    model.weights = _weights((pull, squares))
    if aside:
        scores = np.array([model.weights[:, slots] @ values for slots, values in texts[:aside]])
        losses = {}
        for temperature in np.geomspace(0.02, 5, 40):
            model.temperature = temperature
            losses[temperature] = -np.log(model.probabilities(scores)[np.arange(aside), truth[:aside]] + 1e-9).mean()
        model.temperature = float(min(losses, key=losses.get))
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """The predicted language of each text and its probability, as a struct of ``lang_pred`` and ``score``.

    Null texts and texts without a letter get ``UNKNOWN`` and 0.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")(text)
