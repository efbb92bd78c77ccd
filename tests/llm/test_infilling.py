"""Fill-in-the-middle texts against a plain Python version, and back again."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tarmac.llm import infilling, queries

# Made up for the test: characters that patterns and replacements treat specially, markers, and characters of two code units.
TEXTS = [None, "", " ", "a", "abc def", "x<P>y", "<S", "é𝄞 ab\n c\0", "ab$1 \\2 {3}\r\n", "one two " * 60_000, "x" * 300_000]


def by_hand(key: object, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    first, last = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:last], units[last:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", text, None
    if draws[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


def test_texts_are_cut_and_restored(spark):
    rows = [(i, text, "old", "old") for i, text in enumerate(TEXTS * 9)] + [(None, "no key here", "old", "old"), (4, "abc def", "old", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, units string").repartition(5)
    output, form = F.col("output"), F.col("form")
    found = infilling.fill_in_middle(docs).select(
        "*", infilling.restored(output, form).alias("back"), infilling.parts(output, form).alias("parts")).collect()
    # The text column comes back unchanged beside the output.
    assert sorted(map(repr, ((r["doc_id"], r["text"]) for r in found))) == sorted(map(repr, (r[:2] for r in rows)))
    for row in found:
        units, kind, made, parts = by_hand(row["doc_id"], row["text"])
        assert (row["units"], row["form"], row["output"], row["back"]) == (units, kind, made, row["text"] or "")
        assert (tuple(row["parts"]) if row["parts"] else None) == parts
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_every_document_has_its_digests(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.infilled_texts(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        units, kind, made, parts = by_hand(key, text)
        chars = (None, None) if parts is None else (len(parts[0]), len(parts[1]))
        digests = tuple(hashlib.sha256(t.encode()).hexdigest() for t in (made, text or ""))
        assert tuple(found[key])[1:] == (units, kind, *chars, *digests)
