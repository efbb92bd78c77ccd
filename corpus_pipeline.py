"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it kept. The first three drop documents: repetitive ones, exact
copies and near-copies. The fourth repeats or drops documents until the sources meet their target weights. The last
cuts the texts into token pieces and places them into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import exact_duplicates as exact
from tarmac.llm import mixing, near_duplicates, packing, repetition
from tarmac.llm.tables import save
from tarmac.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repetition.keep_varied(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact.exact_duplicates(docs).filter("kept").select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as rows: a document stands in it as often as the mix takes it."""
    mix = mixing.mix_sources(docs, mixing.cycle_weights(docs))
    return mixing.repeated(mix).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences with their token ids."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("source mix", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
