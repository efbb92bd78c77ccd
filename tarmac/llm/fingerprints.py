"""Document fingerprints: one-permutation MinHash, 256 bins of 4 bits each.

Every run of five words is hashed once. The hash's first 8 bits name a bin and each bin keeps its smallest hash. A bin
that stays empty takes over the hash of another one, found by optimal densification: hashed probes that depend only on
the bin and the attempt, so two texts with the same hashes there take the same one. Of each hash only the lowest 4 bits
are stored. Bins of unlike texts agree by chance in one case out of 16, for which ``likeness`` corrects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 5
BIN_BITS, KEPT_BITS = 8, 4
BINS = 1 << BIN_BITS
# Bits of a hash below those that name its bin.
REST_BITS = 64 - BIN_BITS
REST = (1 << REST_BITS) - 1
# Probes for an empty bin before all filled ones are ranked for it.
PROBES = 12


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def run_hashes(text: Column, length: int = RUN) -> Column:
    """One 64-bit hash for each run of ``length`` words; a shorter text is one run. Case and white space do not count."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def combined(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.when(F.size(hashes) < length, F.least(F.size(hashes), F.lit(1))).otherwise(F.size(hashes) - length + 1))
        return F.transform(first, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, length))))

    return bind(F.transform(words, lambda word: F.xxhash64(word)), combined)


def _bin(value: Column) -> Column:
    return F.shiftright(value, REST_BITS)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, in the bins' order as signed numbers; an empty bin has all lower bits set."""
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), REST_BITS).bitwiseOR(F.lit(REST)))
    return bind(F.sort_array(F.concat(hashes, marks)), lambda ordered: F.filter(
        ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1)))))


def _filled(bins: Column) -> Column:
    """All bins, with the empty ones filled."""
    def is_empty(h: Column) -> Column:
        return h.bitwiseAND(F.lit(REST)) == REST

    def fill(full: Column) -> Column:
        def probe(i: Column, attempt: int) -> Column:
            found = F.get(bins, F.pmod(F.xxhash64(i, F.lit(attempt)), F.lit(BINS)).cast("int"))
            return F.nullif(found, found.bitwiseOR(F.lit(REST)))

        def ranked(i: Column) -> Column:
            # However few bins are filled, one of them comes first for this one.
            return F.array_min(F.transform(full, lambda h: F.struct(F.xxhash64(i, _bin(h)).alias("rank"), h.alias("hash"))))["hash"]

        # Hashed again with the bin: else two short texts whose few hashes end alike would agree in many bins.
        return F.transform(bins, lambda h, i: F.when(~is_empty(h), h).otherwise(
            F.xxhash64(F.coalesce(*(probe(i, a) for a in range(PROBES)), ranked(i)), i)))

    return bind(F.filter(bins, lambda h: ~is_empty(h)), fill)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``: 256 hexadecimal digits, one for each bin.

    Equal texts have equal fingerprints. Texts without words, and nulls, have an empty one.
    """
    hashes = run_hashes(F.coalesce(text, F.lit("")))
    digits = F.array(*(F.lit(f"{d:x}") for d in range(1 << KEPT_BITS)))

    def packed(found: Column) -> Column:
        bins = bind(_smallest(found), _filled)
        return F.when(F.size(found) == 0, "").otherwise(
            F.array_join(F.transform(bins, lambda h: F.get(digits, h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)).cast("int"))), ""))

    return bind(hashes, packed)


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of word runs that two texts have in common, from 0 to 1, by their fingerprints.

    Its standard error is 0.03 at most for texts of some hundred words. Texts without words are like each other and
    unlike all others.
    """
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda equal: equal))
    chance = 1 / (1 << KEPT_BITS)
    found = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(found)
