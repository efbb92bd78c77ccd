"""Finding licence texts by the digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, list numbers, copyright lines, the holder's name and a
few spellings. The canonical form removes all of these, so a plain hash join finds every copy of a known text and
nothing else. The full texts are in ``licence_texts``, one file each: the licence's name, and ``_2`` for another wording.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts, as words after lower-casing.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "organisation": "organization", "merchantibility": "merchantability", "whilst": "while", "v": "version",
    "https": "http",
}

# Statements by which a text names its licence, and short licences in full: (licence, text).
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
)

# Title lines that copies of a text have or lack.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT License (Expat)", "Expat License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"),
}
# After this line, texts explain how to apply the licence; copies often leave that out.
TERMS_END = "END OF TERMS AND CONDITIONS"


def _full_texts() -> Iterator[tuple[str, str]]:
    """Each full text with and without a title, and with and without what follows its terms."""
    texts = [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir()]
    for licence, text in [*texts, *((name, text) for name, text in KNOWN_TEXTS if "\n" in text)]:
        terms, end, _ = text.partition(TERMS_END)
        for body in {text, terms, terms + end}:
            yield licence, body
            yield from ((licence, f"{title}\n\n{body}") for title in TITLES.get(licence, ()))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts as ``licence`` and ``licence_text``."""
    return spark.createDataFrame([*KNOWN_TEXTS, *_full_texts()], "licence string, licence_text string")


# Copyright lines name a year or holder; a wrapped line of the terms may start with the same word.
_DROPPED = (r"(?m)^\W*(?:(?:copyright\W*(?:\(c\)|©|[0-9<\[{])|\(c\)\s*(?:copyright|[0-9<\[{])|©|all rights reserved)[^\n]*$"
            r"|copyright (?!holders?\b|owners?\b|notices?\b)[^\n]*(?=\n\s*\n|\n?\z)|[0-9]{1,2}\.\s)")
# Who gives no warranty and whose name may not be used, in short permissive licences.
_HOLDER = r"\b(neither the names?|software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)\b"


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines, holders, punctuation and variant spellings."""
    plain = F.regexp_replace(F.lower(text), _DROPPED, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    plain = reduce(lambda t, e: F.replace(t, F.lit(f" {e[0]} "), F.lit(f" {e[1]} ")), EQUIVALENT.items(), plain)
    return F.btrim(F.when(F.contains(plain, F.lit(" as is ")), F.regexp_replace(plain, _HOLDER, "$1 $2")).otherwise(plain))


def match_licences(texts: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``texts`` whose entire text is a known licence, with its name as ``licence``.

    ``known`` has ``licence`` and ``licence_text``; it is a list written by hand and is broadcast. Its texts are
    digested in the same way, and one text with several names counts once, under the first in order. Null texts, and
    texts without a letter or digit, match nothing. A column named ``licence`` is replaced.
    """
    digests = (known.select("licence", canonical(F.col("licence_text")).alias("_plain")).filter("_plain != ''")
                    .groupBy(F.sha2("_plain", 256).alias("_digest")).agg(F.min("licence").alias("licence")))
    lengths = [n for n, in known.select(F.length(canonical(F.col("licence_text")))).distinct().collect() if n]
    plain = texts.drop("licence").withColumn("_plain", canonical(F.col(text)))
    # Texts of other lengths cannot match, so their digests are not computed.
    return (plain.filter(F.length("_plain").isin(lengths)).withColumn("_digest", F.sha2("_plain", 256))
                 .join(F.broadcast(digests), "_digest").drop("_plain", "_digest"))


def licences_in_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every place where a document states a known licence: as its whole text, or in a line of its own.

    Returns ``doc_id``, ``line`` (from 1; 0 for the whole text) and ``licence``. A one-line document that is a licence
    gives both rows. Repeated rows of ``docs`` give repeated results.
    """
    whole = match_licences(docs.select("doc_id", F.lit(0).alias("line"), "text"), known)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("_at", "text"))
    by_line = match_licences(lines.select("doc_id", (F.col("_at") + 1).alias("line"), "text"), known)
    return whole.unionByName(by_line).select("doc_id", "line", "licence")
