"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, root) and returns the documents it leaves, with
their columns; the last returns where each piece of them stands in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import language_id, mixing, near_dedup, personal_data, queries
from millrace.llm.tables import settle
from millrace.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in any language the labelled ones have; without labels, none."""
    model = language_id.learn_languages(docs, "text", "lang", "doc_id", queries.word_tokenizer())
    if not model.languages:
        return docs
    found = language_id.identify(docs, "text", model, "__language", "__sure")
    return found.where(F.col("__language") != language_id.UNDETERMINED).drop("__language", "__sure")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs, "doc_id", "text")


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs, "text").withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target weight."""
    return mixing.mixed_rows(queries.mix_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokenized documents into sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("known_languages", known_languages),
    ("without_near_copies", without_near_copies),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name)
    return docs
