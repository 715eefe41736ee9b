"""One report for each corpus operator: it reads its table from a folder and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from curricle.llm import (byte_bpe, html_text, jaccard_join, licenses, line_dedup, mixing, quality, suffix_dedup, top_k,
                          toxicity, vector_codes)
from curricle.llm.tables import table


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated passages are removed."""
    return suffix_dedup.remove_repeats(table(spark, folder, "documents")).drop("text_hash")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its tokens and decoded bytes."""
    return byte_bpe.encode_texts(table(spark, folder, "documents"), byte_bpe.load_ranks(rank_file()))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.quality_verdicts(table(spark, folder, "documents")).drop("lang")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.taken_words(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    return top_k.nearest_embeddings(table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = jaccard_join.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"), ["page_id", "url"])


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines found in many documents are removed."""
    return line_dedup.line_digests(table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with their errors."""
    return vector_codes.code_report(table(spark, folder, "embeddings"))
