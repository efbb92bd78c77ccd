"""Text quality learned from trusted good texts and unlabelled ones (positive-unlabelled learning).

No text has to be known as bad. The risk on bad texts is the risk of calling unlabelled texts good, less the part
that good texts among them explain; that part is their share (the class prior) times the risk on trusted texts. The
difference cannot be negative in truth, so it is held at zero where the model starts to fit noise.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repetition import figures
from tarmac.llm.tables import sample_per_class

# Texts of each kind, trusted and unlabelled, that the model is learned on.
LEARN_TEXTS = 10_000
HIDDEN, STEPS, RATE, SHRINK = 12, 400, 0.02, 1e-4

_PUNCTUATION = string.punctuation.encode()


def features(text: str | None) -> list[float]:
    """Form and repetition of a text; no words or names, so it carries over to other languages."""
    words, chars, symbols, dup_lines, repeated, share, line_share, _, _ = figures(text)
    raw = (text or "").encode()
    size, n = max(1, len(raw)), max(1, words)
    upper = size - len(raw.translate(None, string.ascii_uppercase.encode()))
    digits = size - len(raw.translate(None, string.digits.encode()))
    marks = size - len(raw.translate(None, _PUNCTUATION))
    distinct = len(set(raw.split())) / n
    return [np.log1p(words), min(chars / n, 30.0), min(symbols / n, 2.0), repeated / n, share, line_share, upper / size,
            digits / size, min(marks / n, 3.0), distinct, min(raw.count(b"\n") / n, 1.0), np.log1p(dup_lines)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """A small network over standardised features."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -8, 8)

    def raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, bias, outer, last = self.layers
        hidden = np.tanh(x @ inner + bias)
        return hidden, hidden @ outer + last

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        x = self.standard(np.array([features(t) for t in texts]))
        return _sigmoid(self.slope * self.raw(x)[1] + self.shift)

    def calibrate(self, good: np.ndarray, bad: np.ndarray, prior: float) -> None:
        """Fit a slope and a shift, so that scores are the probability of a good text."""
        out = np.concatenate([self.raw(self.standard(x))[1] for x in (good, bad)])
        truth = np.concatenate([np.ones(len(good)), np.zeros(len(bad))])
        weight = np.where(truth == 1, prior / len(good), (1 - prior) / len(bad))
        line, by = np.array([self.slope, self.shift]), np.stack([out, np.ones_like(out)], axis=1)
        for _ in range(30):
            chance = _sigmoid(by @ line)
            curve = by.T @ (by * (weight * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
            line = line - np.clip(np.linalg.solve(curve, by.T @ (weight * (chance - truth)) + 1e-3 * (line - [1, 0])), -1, 1)
        self.slope, self.shift = max(float(line[0]), 0.1), float(line[1])


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    if not len(trusted) or not len(unlabelled):
        width = max(trusted.shape[1:] + unlabelled.shape[1:] + (1,))
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(0.0)])
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    draw = np.random.default_rng(0)
    layers = [draw.normal(0, 0.3, (trusted.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN), np.array(0.0)]
    model = QualityModel(center, scale, layers)
    good, mixed = model.standard(trusted), model.standard(unlabelled)
    mean, spread = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    x = np.vstack([good, mixed])
    for step in range(1, STEPS + 1):
        hidden, out = model.raw(x)
        of_good, of_mixed = out[:len(good)], out[len(good):]
        bad_risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        on_good, on_mixed = _sigmoid(of_good) / len(good), _sigmoid(of_mixed) / len(mixed)
        if bad_risk >= 0:
            slope = np.concatenate([prior * (on_good - 1 / len(good)) - prior * on_good, on_mixed])
        else:
            slope = np.concatenate([prior * on_good, -on_mixed])
        back = np.outer(slope, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum()]
        for k, g in enumerate(slopes):
            g = g + SHRINK * layers[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.999 * spread[k] + 0.001 * g * g
            layers[k] = layers[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _features_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"kind": batch["kind"], "x": [features(t) for t in batch["text"]]})


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the texts of ``docs``; ``labels`` has ``doc_id`` and ``quality`` for some of them.

    Texts labelled 1 are trusted. The unlabelled sample is drawn from all texts, whatever their label. The class prior
    is the share of 1 among the labels. Texts labelled 0, if any, only help to turn scores into probabilities. Labels that are null or contradict each other are left out. Without trusted
    texts, or without any, every score is 0.5.
    """
    known = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
                   .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).filter("quality = _most"))
    known = docs.select("doc_id").filter("doc_id is not null").join(known, "doc_id").select("doc_id", F.col("quality").cast("int"))
    prior = known.agg(F.avg("quality")).first()[0] or 0.5
    labelled = sample_per_class(known.filter("quality in (0, 1)"), "quality", "doc_id", LEARN_TEXTS).distinct()
    # About LEARN_TEXTS ids of each label: small enough to broadcast.
    texts = (docs.join(F.broadcast(labelled), "doc_id").select(F.col("quality").alias("kind"), "text")
                 .unionByName(sample_per_class(docs.select("doc_id", "text", F.lit(-1).alias("kind")), "kind", "doc_id", LEARN_TEXTS)
                              .select("kind", "text")))
    found = texts.mapInPandas(_features_of, "kind int, x array<double>").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), -1) if len(found) else np.empty((0, 1))
    # In an order that follows from the rows alone.
    bad, good, mixed = ((rows := x[found["kind"] == kind])[np.lexsort(rows.T)] if (found["kind"] == kind).any() else x[:0]
                        for kind in (0, 1, -1))
    prior = min(max(prior, 0.05), 0.95)
    model = fit(good, mixed, prior)
    if len(bad) and len(good):
        model.calibrate(good, bad, prior)
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each text, null ones as empty; higher scores are likelier good."""
    return F.pandas_udf(lambda texts: pd.Series(model.score(texts)), "double")(text)
