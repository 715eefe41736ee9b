"""Corpus pipeline: from raw documents to token counts of a training mix.

Each stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last returns token counts. ``run`` stores every stage's
result before the next reads it.

Defined cases: null and empty texts are not toxic, no copies of each other and hold no passages, but the mix takes
no words of them, so they end there. Of a repeated row one stays, of near copies that with the smallest id. Other
columns than those of ``documents`` pass through, whatever their names. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curricle.llm import byte_bpe, jaccard_join, mixing, suffix_dedup, toxicity
from curricle.llm.reports import rank_file
from curricle.llm.tables import store, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    return toxicity.harmless(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.first_of_groups(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; emptied ones go."""
    return suffix_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' parts that a mix of all sources takes."""
    return mixing.mixed_documents(docs)


def count_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return byte_bpe.encode_texts(docs, byte_bpe.load_ranks(rank_file()))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated passages", cut_repeated_passages),
          ("source mix", mix_sources), ("tokens", count_tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
