"""Corpus operators on small made-up tables, odd rows included, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_duplicates, languages, licences, likelihood, mixing, near_duplicates, packing, personal_data, quality, queries, repetition
from tarmac.llm.tables import save

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"


def words(n: int, seed: int, syllables: str = "ba ce di fo gu ha je ki lo mu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near-copies, nulls, empty and long ones, repeated rows, and columns with names of results."""
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    texts = [base, base.replace(" ", "\n"), " ".join(near), base, None, "", " \n\t", "one", "a b c", words(30_000, 2), "x" * 50_000]
    texts += [words(60, seed) for seed in range(10, 30)]
    rows = [(i, t, "xx", f"s{i % 4}" if i % 5 else None, "old", "old") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = exact_duplicates.exact_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault("".join((row["text"] or "").split()), []).append(row)
    for group in groups.values():
        best = min(group, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(best["doc_id"], len(group))}
        assert sum(r["kept"] for r in group) == 1
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = {r["doc_id"]: near_duplicates.runs(r["text"]) for r in docs.collect()}
    root = {i: i for i in texts}
    for a in sorted(i for i in texts if i is not None):
        for b in sorted(i for i in texts if i is not None and i < a):
            union = len(np.union1d(texts[a], texts[b]))
            if union and 100 * len(np.intersect1d(texts[a], texts[b])) >= 75 * union:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert all(r["component_id"] == root[r["doc_id"]] and r["n_shingles"] == len(texts[r["doc_id"]]) for r in rows)
    assert near_duplicates.without_near_duplicates(docs).count() == sum(r["kept"] for r in rows)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_clusters_are_joined_across_blocks(spark, monkeypatch):
    base = words(300, 5).split()
    copies = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(0, 280, 7)]
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_long_texts_visit_blocks_in_several_groups(spark, monkeypatch):
    confirm, most = near_duplicates._confirm, 2000

    def bounded(block: pd.DataFrame) -> pd.DataFrame:
        visiting = sum(len(r) // 8 for r in block["_runs"][block["_visits"]])
        if visiting > 3 * most:
            raise ValueError(f"{visiting} runs visit one block")
        return confirm(block)

    monkeypatch.setattr(near_duplicates, "_confirm", bounded)
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", most)
    # Texts without a common run, in one cluster of three blocks.
    rows = [(0, 3, i, bytes(96), near_duplicates.runs(words(300, i)).tobytes(), i, False) for i in range(40)]
    members = spark.createDataFrame(rows, "_cluster long, _blocks int, _node long, _signature binary, _runs binary, _label long, _visits boolean")
    assert near_duplicates._large_components(members).filter("node != root").isEmpty()


def test_mix_meets_targets(spark, docs, empty):
    many = spark.createDataFrame([(i, words(5 + i % 40, i), "abc"[i % 7 % 3]) for i in range(900)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(many, mixing.cycle_weights(many))
    rows = mix.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert sum(r["target"] for r in rows) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(r["taken"] - r["target"]) < 3 and r["target"] <= 3 * r["size"] + 1e-6 for r in rows)
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(many, mixing.cycle_weights(many)).collect())
    assert mixing.repeated(mix).count() == mix.agg(F.sum("repeats")).first()[0]
    odd = mixing.mix_sources(docs, mixing.cycle_weights(docs))
    assert odd.count() == docs.count() and odd.filter("taken > 3 * size").isEmpty()
    assert mixing.mix_sources(empty, mixing.cycle_weights(empty)).count() == 0


def test_mix_targets_with_a_tie_of_the_nameless_source(spark):
    sizes = [20000, 50, 1, 1, 50, 1000, 50, 1000, 1000]
    rows = [(name, size, (5.0, 2.0, 1.0)[i % 3]) for i, (name, size) in enumerate(zip([*"abcdefgh", None], sizes))]
    found = mixing.targets(spark.createDataFrame(rows, "source string, size long, weight double"), 3)
    assert found.agg(F.sum("target")).first()[0] == pytest.approx(sum(sizes))


def test_tokens_of_odd_spaces_and_markers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a<|endoftext|>b", "x <|endoftext|> y", " lead", "trail ", "line\n", "a \nb\n c", "tab\t end\n", "\u0120 a\u0120b", "  two  ", " ", "\u00a0x \u00a0", "x\u2003 y", "é\u3000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in packing.token_pieces(docs, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    unique = docs.dropDuplicates(["doc_id"])
    rows = packing.pack(packing.token_pieces(unique, path)).collect()
    ids: dict = {}
    for row in sorted(rows, key=lambda r: r["start"]):
        ids.setdefault(row["doc_id"], []).extend(np.frombuffer(row["tokens"], "<u4").tolist())
    assert ids == {r["doc_id"]: tokenizer.encode(r["text"] or "").ids + [packing.END_ID] for r in unique.collect()}
    ends: dict = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= packing.SEQUENCE
    assert len(ends) <= 1.02 * sum(ends.values()) / packing.SEQUENCE + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_packing_texts_keeps_one_python_process_a_task(docs, empty, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plans = []
    monkeypatch.setattr(packing, "save", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or save(df, name))
    found = packing.pack_texts(docs, path)
    assert plans[0].split("== Physical Plan ==")[1].count("MapIn") == 1
    expected = packing.pack(packing.token_pieces(docs, path))
    assert found.columns == expected.columns
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert packing.pack_texts(empty, path).count() == 0


def test_repetition_rules(docs):
    assert repetition.figures("a b c a b c\nx y\nx y")[:5] == (10, 10, 0, 1, 6)
    assert repetition.figures(words(200, 3))[-1]
    assert not repetition.figures(" ".join(["same"] * 100))[-1]
    assert repetition.figures(None)[-2:] == (True, False)
    kept = repetition.keep_varied(docs)
    assert kept.columns == docs.columns and kept.filter("text is null or length(text) < 50").isEmpty()


def test_licences(spark, docs):
    known = licences.known_licences(spark)
    texts = spark.createDataFrame([(1, "RELEASED under the MIT licence"), (2, "Copyright (c) 2020 Nobody\nReleased under the MIT License."),
                                   (3, "prose\nLicensed under the Apache License, version 2.0"), (4, "Not released under the MIT License."),
                                   (5, None), (6, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["licence"]) for r in licences.licences_in_documents(texts, known).collect()}
    assert found == {(1, 0, "MIT"), (1, 1, "MIT"), (2, 0, "MIT"), (2, 2, "MIT"), (3, 2, "Apache-2.0")}
    assert licences.licences_in_documents(docs, known).count() == 0


def test_full_licence_files(spark):
    known = licences.known_licences(spark)
    texts = {name: text for name, text in licences.KNOWN_TEXTS if "\n" in text}
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC-BY-SA-4.0", "BSD-3-Clause"):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            texts[name] = file.read()
    # Made-up holders; each text is wrapped anew.
    files = {"MIT": "MIT License\n\nCopyright (c) 2021 Ann Lee\n\n" + textwrap.fill(texts["MIT"], 78),
             "ISC": "ISC License\n\nCopyright 2021, Ann Lee\n\n" + textwrap.fill(texts["ISC"], 60),
             "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2021, Ann Lee\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].partition("reserved.")[2]
             .replace("the University", "Ann Lee").replace("THE REGENTS AND CONTRIBUTORS", "ANN LEE"),
             "Apache-2.0": texts["Apache-2.0"].partition("END OF TERMS")[0], "GPL-3.0": texts["GPL-3.0"].replace("https:", "http:"),
             "LGPL-2.1": texts["LGPL-2.1"], "MPL-2.0": texts["MPL-2.0"].upper(), "CC-BY-SA-4.0": texts["CC-BY-SA-4.0"]}
    docs = spark.createDataFrame([*files.items(), ("other", files["MIT"] + "\nand more")], "doc_id string, text string")
    found = licences.licences_in_documents(docs, known).filter("line = 0").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {name: name for name in files} and len(found) == len(files)


def test_personal_data(docs):
    # Made-up addresses and numbers.
    text = "write to ann.b@mail.example.com or +1 (555) 010-9999, 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 or 4111 1111 1111 1112"
    good, bad = personal_data.strict_spans(text)
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in good] == [
        ("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert [text[s:e] for s, _, e in bad if e - s >= 10] == ["10.0.0.256", "4111 1111 1111 1112"]
    model = personal_data.learn(docs)
    assert docs.select(personal_data.personal_spans(F.col("text"), model).alias("s")).filter("size(s.strict) > 0").isEmpty()
    assert "[email]" in personal_data.redact(docs.limit(1).withColumn("text", F.lit(text)), model).first()["text"]


def test_personal_data_beside_numbers_and_without_country_code(docs):
    # Made-up addresses and numbers.
    texts = {"call 212-555-0147 now": ["212-555-0147"], "ring (212) 555-0147.": ["(212) 555-0147"], "Büro 030/1234567": ["030/1234567"],
             "qty 2 4111111111111111": ["4111111111111111"], "qty 2 4111 1111 1111 1111": ["4111 1111 1111 1111"],
             "4111111111111111 4111111111111111": ["4111111111111111"] * 2, "room 2 212-555-0147": ["212-555-0147"],
             "212-555-0147 212-555-0148": ["212-555-0147", "212-555-0148"], "tel. 2125550147": ["2125550147"],
             "+1 (269) 555-3296 4111111111111111": ["+1 (269) 555-3296", "4111111111111111"], "lee at mail dot com": ["lee at mail dot com"],
             "ring 0041 79 123 45 67 today": ["0041 79 123 45 67"], "0033 6 12 34 56 78": ["0033 6 12 34 56 78"],
             "on 2024-01-15 10:30": [], "from 1914-1918": [], "id 2125550147": [], "10.0.0.256": [], "4111 1111 1111 1112": [], "12 345 678 in all": [],
             "1 2 3 4 5 6 7 8 9 10 11": []}
    found = docs.sparkSession.createDataFrame([(t,) for t in texts], "text string")
    rows = found.select("text", personal_data.personal_spans(F.col("text"), personal_data.learn(docs)).alias("s")).collect()
    assert {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["s"]["added"]] for r in rows} == texts


def test_personal_data_counts_strict_matches(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["+1 (555) 010-9999 or 212-555-0147, ann@mail.example.com or lee at mail dot com", "call 212-555-0147 now", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in map(rows.get, range(3))] == [(1, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert [rows[i]["spans"].count("phone") for i in range(3)] == [2, 1, 0]


def test_languages_on_held_out_texts(spark, docs):
    kinds = {"aa": "ba ce di fo gu", "bb": "str ink olt erd ump", "cc": "é à ou ai ê"}
    rows = [(i, words(40, i, kinds[lang]), lang) for i in range(240) for lang in [list(kinds)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn(table.filter("doc_id < 180"))
    found = [model.predict(text) for _, text, _ in rows[180:]]
    assert np.mean([lang == row[2] for (lang, _), row in zip(found, rows[180:])]) > 0.95
    assert model.predict("12 34") == model.predict(None) == ("und", 0.0)
    assert languages.learn(table.limit(0)).predict("text") == ("und", 0.0)
    assert docs.select(languages.language(F.col("text"), model).alias("l")).filter("l.score not between 0 and 1").isEmpty()


def test_quality_of_no_texts(empty):
    labels = empty.sparkSession.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert empty.select(quality.quality(F.col("text"), quality.learn(empty, labels))).count() == 0


def test_numbers_in_many_groups():
    # A made-up card number, written digit by digit.
    text = "card " + " ".join("4111111111111111")
    assert (5, 2, len(text)) in set(personal_data._numbers(text))


def test_quality_on_held_out_texts(spark):
    junk = [" ".join(w + "###" for w in words(80, i).split()) for i in range(300)]
    rows = [(i, words(80, i) if i % 4 else junk[i % 300]) for i in range(600)]
    table = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(5, None)], "doc_id long, quality int")
    model = quality.learn(table.filter("doc_id < 400 or doc_id is null"), labels)
    scores = model.score(pd.Series([t for _, t in rows[400:]]))
    good = np.array([i % 4 > 0 for i in range(400, 600)])
    assert np.mean((scores >= 0.3) == good) > 0.98
    assert 0 <= model.score(pd.Series([None, ""]))[0] <= 1


def test_likelihoods(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    start = likelihood.vocabulary_scores(path)
    lattice = likelihood.Lattice(start)

    def ways(word: str) -> float:
        reach = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - max(map(len, start))), end):
                score = start.get(word[begin:end], -9 - 5.5 * len(word[begin].encode()) if end == begin + 1 else -np.inf)
                reach[end] += reach[begin] * np.exp(score)
        return np.log(reach[-1]) + lattice.stop

    assert "▁government" in start and "▁information" in start
    sample = ["the", "thinking", "information", "governmental", "é", "日本", "x" * 40]
    assert lattice.spell(sample) == pytest.approx([ways("▁" + w) for w in sample])
    rows = likelihood.text_likelihoods(docs, F.col("doc_id") % 3 != 0, path).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    tokens = [w for r in docs.collect() if r["doc_id"] is not None and r["doc_id"] % 3 for w in [*(r["text"] or "").split(), None]]
    assert {r["train_tokens"] for r in rows} == {len(tokens)}
    one = next(r for r in rows if r["doc_id"] == 8)
    total = len(tokens) + 0.1 * (len(set(tokens)) + 1)
    assert one["base_score"] == pytest.approx(sum(np.log10((tokens.count(w) + 0.1) / total) for w in ["a", "b", "c", None]))
    assert likelihood.text_likelihoods(empty, F.lit(True), path).count() == 0
