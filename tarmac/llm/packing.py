"""Packing tokenised documents into training sequences of fixed length, as a cutting-stock problem.

Documents are cut into whole sequences and one remainder each. Which remainders share a sequence is decided on their
length histogram alone: column generation solves the linear program over patterns (how many pieces of each length class
fill a sequence), a knapsack finds the next pattern by the current prices, and the rounded-down pattern counts say how
often each is used. Pieces are then ranked within their length class and take the patterns' places by rank. The
program's size depends on the number of length classes, never on the number of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import save

SEQUENCE = 1024
# Width of a length class: a piece may leave this many places less one unused.
GRID = 8
# The patterns may need this share of sequences more than the best ones.
TOLERANCE = 0.002
END_ID = 0
# Largest table of rank offsets that is broadcast; beyond it the join shuffles.
BROADCAST_OFFSETS = 500_000

# Where white space precedes a space, a token may reach across it.
_DOUBLE_SPACE = re.compile(r"\s ")
_CACHE_ENTRIES, _LONGEST_KEPT = 600_000, 100
_TEXTS_AT_ONCE = 500
_WORDS_AT_ONCE = 200


class _Encoder:
    """Token ids as little-endian 32-bit integers; the ids of recent words are kept, up to a fixed number.

    A cut between a character and the single space after it never splits a token, so texts are encoded word by word.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        # The tasks already run side by side.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        pieces = self.tokenizer.get_vocab()
        # Whether a token begins with a space, which the vocabulary spells as this letter.
        self.begins = np.zeros(max(pieces.values()) + 1, bool)
        self.begins[[i for piece, i in pieces.items() if piece.startswith("\u0120")]] = True
        # A word stands for itself after a space; with a space before it, for itself at the start of a text.
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_spaces(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word with a space before it, read off longer texts: a token that begins with a space begins a word."""
        groups = [words[i:i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)]
        for ids in self._encoded([" " + " ".join(group) for group in groups]):
            starts, raw = (4 * np.flatnonzero(self.begins[ids])).tolist(), ids.tobytes()
            yield from (raw[start:end] for start, end in zip(starts, [*starts[1:], len(raw)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [[text] if _DOUBLE_SPACE.search(text) else text.split(" ") for text in texts]
        for found in words:
            found[0] = " " + found[0]
        known = self.known
        new = set().union(*words).difference(known)
        if len(known) + len(new) > _CACHE_ENTRIES:
            known.clear()
            new = set().union(*words)
        # Beginnings of texts, and words that would meet the next one's space with white space of their own.
        alone = [w for w in new if not w or w[0] == " " or w[-1].isspace()]
        new = list(new.difference(alone))
        known.update(zip(alone, (ids.tobytes() for ids in self._encoded([w[1:] if w.startswith(" ") else " " + w for w in alone]))))
        known.update(zip(new, self._after_spaces(new), strict=True))
        ids = [b"".join(map(known.__getitem__, found)) for found in words]
        for word in [*alone, *new]:
            if len(word) > _LONGEST_KEPT:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoder:
    """One encoder for all tasks that a worker runs in turn, so that known words stay known."""
    return _Encoder(vocabulary)


def _cutter(tokenizer: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The function that cuts a task's texts into pieces of token ids."""
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_AT_ONCE):
                pieces = []
                texts = [text or "" for text in batch["text"].iloc[i:i + _TEXTS_AT_ONCE]]
                for doc_id, ids in zip(batch["doc_id"].iloc[i:i + _TEXTS_AT_ONCE], encoder.encode(texts)):
                    ids += end
                    for start in range(0, len(ids), 4 * SEQUENCE):
                        piece = ids[start:start + 4 * SEQUENCE]
                        pieces.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
                out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "doc_tokens", "tokens"])
                yield out.astype({"doc_id": batch["doc_id"].dtype}) if len(out) else out

    return cut


def _pieces_schema(docs: DataFrame) -> str:
    return f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, doc_tokens long, tokens binary"


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut the tokens of each document into pieces of at most ``SEQUENCE``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``tokenizer`` is the path of a tokenizer file, read
    here and sent to the tasks. Each document's ids end with ``END_ID``, so an empty one has one token. Returns
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens`` and ``tokens``: the ids as
    little-endian unsigned 32-bit integers. Repeated rows give repeated pieces.
    """
    return docs.select("doc_id", "text").mapInPandas(_cutter(tokenizer), _pieces_schema(docs))


def _dearest(prices: np.ndarray, widths: np.ndarray, room: int) -> np.ndarray:
    """The pattern of the greatest total price that fits: an unbounded knapsack by dynamic programming."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fit = np.searchsorted(widths, space, side="right")
        value[space], last[space] = value[space - 1], -1
        if fit:
            totals = value[space - widths[:fit]] + prices[:fit]
            if totals[best := int(totals.argmax())] > value[space] + 1e-12:
                value[space], last[space] = totals[best], best
    pattern, space = np.zeros(len(widths), int), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= widths[last[space]]
    return pattern


def cut_patterns(counts: np.ndarray, most_steps: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold all pieces in few sequences.

    ``counts[k]`` is the number of pieces of class ``k``, which take ``k + 1`` of the ``len(counts)`` units of a
    sequence. The linear program is solved by column generation; the pieces that rounding down leaves over, fewer than
    fit into one sequence per pattern, are placed first-fit from the longest down.
    """
    room = len(counts)
    used = np.nonzero(counts)[0]
    if not len(used):
        return []
    widths, need = used + 1, counts[used].astype(float)
    columns = [row for row in np.diag(room // widths)]
    inverse, amounts = np.diag(1 / (room // widths)), need / (room // widths)
    for _ in range(most_steps):
        prices = inverse.sum(axis=0)
        pattern = _dearest(prices, widths, room)
        # The optimum is at most this factor lower (Farley's bound).
        if prices @ pattern <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        columns[out] = pattern

    found, left = [], counts.copy()
    for pattern, amount in zip(columns, amounts):
        full = np.zeros(room, int)
        full[used] = pattern
        times = int(amount + 1e-6)
        if taken := np.nonzero(full)[0].size:
            times = min(times, int((left[full > 0] // full[full > 0]).min())) if taken else 0
        if times:
            left = left - times * full
            found.append((full, times))
    bins: list[list] = []
    for k in range(room - 1, -1, -1):
        for _ in range(int(left[k])):
            spot = next((b for b in bins if b[0] > k), None)
            if spot is None:
                bins.append(spot := [room, np.zeros(room, int)])
            spot[0] -= k + 1
            spot[1][k] += 1
    return found + [(pattern, 1) for _, pattern in bins]


def _ranks(classes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the rows of each class. ``seen`` has each class's next number and moves on."""
    order = np.argsort(classes, kind="stable")
    sizes = np.bincount(classes, minlength=len(seen))
    ranks = np.empty(len(classes), np.int64)
    ranks[order] = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
    seen += sizes
    return ranks


def pack(pieces: DataFrame) -> DataFrame:
    """Place pieces into sequences of at most ``SEQUENCE`` tokens: adds ``sequence_id`` and ``offset``.

    ``pieces`` has the long column ``length`` (1 to ``SEQUENCE``) and any others, which are carried along; columns of
    the two new names are replaced. Pieces of one sequence follow one another from offset 0 without gaps. An empty
    table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kind = F.ceil(F.col("length") / GRID).cast("int")
    schema = pieces.withColumns({"_class": F.lit(0), "_part": F.lit(0), "_rank": F.lit(0).cast("long")}).schema

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each class within the task."""
        part, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE // GRID + 1, np.int64)
        for batch in batches:
            classes = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(classes), part, np.int32)), pa.array(_ranks(classes, seen))],
                names=[*batch.schema.names, "_part", "_rank"])

    return _placed(save(pieces.withColumn("_class", kind).mapInArrow(rank, schema), "packing-pieces"))


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of ``token_pieces``, placed as ``pack`` does.

    Each task cuts and numbers its pieces in one Python process; the two functions in turn keep two processes a task.
    """
    cut = _cutter(tokenizer)

    def cut_and_rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE // GRID + 1, np.int64)
        for pieces in cut(batches):
            classes = -(-pieces["length"].to_numpy(np.int64) // GRID)
            yield pieces.assign(_class=classes, _part=part, _rank=_ranks(classes, seen))

    schema = f"{_pieces_schema(docs)}, _class int, _part int, _rank long"
    return _placed(save(docs.select("doc_id", "text").mapInPandas(cut_and_rank, schema), "packing-pieces"))


def _placed(ranked: DataFrame) -> DataFrame:
    """Give pieces their places by ``_rank``, which numbers those of each ``_class`` within a ``_part``."""
    room = SEQUENCE // GRID
    parts = ranked.groupBy("_class", "_part").agg(F.count("*").alias("_count"))
    offsets = save(parts.withColumn("_before", F.sum("_count").over(Window.partitionBy("_class").orderBy("_part")) - F.col("_count")),
                   "packing-offsets")
    counts = np.zeros(room, np.int64)
    for row in offsets.groupBy("_class").agg(F.sum("_count")).collect():
        counts[row[0] - 1] = row[1]

    # For each class: from which rank on a pattern takes its pieces, into which sequences, and how many into each.
    places: list[list[tuple[int, int, int]]] = [[] for _ in range(room + 1)]
    reached, sequences = np.zeros(room, np.int64), 0
    for pattern, times in cut_patterns(counts):
        for k in np.nonzero(pattern)[0]:
            places[k + 1].append((int(reached[k]), sequences, int(pattern[k])))
            reached[k] += times * pattern[k]
        sequences += times
    tables = [np.array(p, np.int64).reshape(-1, 3) for p in places]

    @F.pandas_udf("long")
    def sequence_of(classes: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.empty(len(classes), np.int64)
        classes, ranks = classes.to_numpy(), ranks.to_numpy()
        for k in np.unique(classes):
            own = classes == k
            starts, first, each = tables[k].T
            at = np.searchsorted(starts, ranks[own], side="right") - 1
            out[own] = first[at] + (ranks[own] - starts[at]) // each[at]
        return pd.Series(out)

    few = offsets.count() <= BROADCAST_OFFSETS
    offsets = offsets.select("_class", "_part", "_before")
    placed = (ranked.join(F.broadcast(offsets) if few else offsets, ["_class", "_part"])
                    .withColumn("_rank", F.col("_rank") + F.col("_before"))
                    .withColumn("sequence_id", sequence_of("_class", "_rank")))
    # At most SEQUENCE pieces share a sequence.
    inside = Window.partitionBy("sequence_id").orderBy(F.col("_class").desc(), "_rank")
    return (placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
                  .select(*[c for c in ranked.columns if c not in ("_class", "_part", "_rank")], "sequence_id", "offset"))
