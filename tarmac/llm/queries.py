"""Corpus jobs over the stored ``documents``: each reads the folder's tables and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exact_duplicates as exact
from tarmac.llm import near_duplicates as near
from tarmac.llm import infilling, languages, licences, likelihood, mixing, packing, personal_data, quality, repetition
from tarmac.llm.tables import fold, without_spaces
from tarmac.sources.tables import table_path


# Documents with this score or more are predicted to be good.
GOOD_SCORE = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by source: how many words of each the mix takes."""
    docs = documents(spark, root)
    mix = mixing.mix_sources(docs, mixing.cycle_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the one of it that stays."""
    docs = documents(spark, root).withColumn("text_sha256", F.sha2(without_spaces(F.col("text")), 256))
    return exact.exact_duplicates(docs, carry=["doc_id", "text_sha256"])


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """The known licences that documents state, as their whole text or in a line."""
    return licences.licences_in_documents(documents(spark, root), licences.known_licences(spark))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of each document and whether it passes the quality rules."""
    return documents(spark, root).select("doc_id", repetition.repetition(F.col("text")).alias("_figures")).select("doc_id", "_figures.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one of it that stays."""
    return near.near_duplicates(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document, learned from the labelled documents of four folds in five."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = documents(spark, root)
    model = languages.learn(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), languages.language(F.col("text"), model).alias("_found"))
                .select("doc_id", "held_out", "_found.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from the labels of four folds in five."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = documents(spark, root)
    model = quality.learn(docs.filter(~held_out), spark.read.parquet(table_path(root, "labels")))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
                .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of each document under a model of nine folds in ten, beside that of plain word counts."""
    learn = fold(F.col("doc_id"), 10) != 0
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (likelihood.text_likelihoods(documents(spark, root), learn, vocabulary)
                      .withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how many strict matches of each kind, and the positions of all spans."""
    docs = documents(spark, root)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), personal_data.learn(docs)).alias("_found"))
    every = F.array_sort(F.concat("_found.strict", "_found.added"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("_found.strict", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)),
                        F.sha2(listed(F.col("_found.strict")), 256).alias("base_sha256"), listed(every).alias("spans"))


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut and reordered for fill-in-the-middle training, with checksums of the new and the restored text."""
    made = infilling.fill_in_middle(documents(spark, root).select("doc_id", "text"))
    output, form = F.col("output"), F.col("form")
    found = infilling.parts(output, form)
    return made.select("doc_id", F.col("units").alias("n"), "form",
                       F.length(found["prefix"]).cast("long").alias("prefix_chars"),
                       F.length(found["middle"]).cast("long").alias("middle_chars"),
                       F.sha2(output, 256).alias("output_sha256"),
                       F.sha2(infilling.restored(output, form), 256).alias("restored_sha256"))
