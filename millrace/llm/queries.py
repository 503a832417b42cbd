"""Corpus jobs over a folder of tables: each reads its whole table, applies one
operator and returns a digest of the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm import (archive, collocations, language_id, license_scan, line_dedup, mixing, near_dedup, nearest,
                          packing, source_audit, top_scores, url_filter)
from millrace.llm.tables import groups_for
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

CRAWL_RULES = (
    url_filter.host_rule(url_filter.ALLOW, "org/"),
    url_filter.host_rule(url_filter.BLOCK, "example.org/es/"),
    url_filter.host_rule(url_filter.BLOCK, "example.org/en/1"),
    url_filter.host_rule(url_filter.ALLOW, "com/fr/"),
    url_filter.host_rule(url_filter.BLOCK, "com/de/"),
)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow each page's address, and the rule that decides."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", CRAWL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "wildcard")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in each document: how many, where and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs, "doc_id", "text")
    named = F.filter("spans", lambda s: s["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.col("best").alias("score"))


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives, equal payloads once, and read back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    path = fresh_dir(spark, "archives")
    archive.write_archives(pages, path, "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    chunks = archive.read_archives(spark, path)
    return chunks.where("last").select(
        F.col("record").cast("bigint").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast("bigint").alias("refers_to"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document stands in training sequences."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences; each piece carries a checksum of its token ids."""
    pieces = packing.token_pieces(docs, "doc_id", "text", word_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def word_tokenizer() -> str:
    """The word-piece tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Plan a mix half as large again as the documents, with the sources weighing 3, 1 and 2 in turn."""
    return mixing.mix_sources(docs, "doc_id", "source", mixing.word_count("text"), weights=(3, 1, 2), share=1.5)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "shards")


HELD_OUT_FOLD = 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the folds that aren't held out."""
    docs = read_table(spark, root, "documents")
    fold = language_id.fold("doc_id")
    model = language_id.learn_languages(docs.where(fold != HELD_OUT_FOLD), "text", "lang", "doc_id", word_tokenizer())
    found = language_id.identify(docs.select("doc_id", "text"), "text", model)
    return found.select("doc_id", F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to, and which one of it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_dedup.group_near_copies(docs, "doc_id", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.search(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, count=20).select(
        F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")


def highest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors with the exactly highest integer inner products for every fiftieth one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("levels"))
    return top_scores.search(vectors, "vec_id", "levels", F.col("vec_id") % 50 == 0, count=5).select(
        F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"),
        F.col("score").cast("bigint").alias("score"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document an earlier one holds, and a digest of what remains without them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, fresh_dir(spark, "line_index"), shards=groups_for(docs.count(), 50_000))
    index.add(docs, "doc_id", "text")
    return index.without_shared_lines(docs, "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms."""
    return source_audit.compare_sources(read_table(spark, root, "documents"), "text", "lang", "source")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return collocations.find_collocations(read_table(spark, root, "documents"), "text", "lang")
