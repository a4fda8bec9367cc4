"""From raw documents to packed training sequences, in stages that each write what they keep.

Every stage is a function of (spark, docs, folder): ``docs`` is what the stage before kept, ``folder``
holds the other tables.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, line_dedup, ngram_join, packing, quality
from tessera.llm.tables import corpus_table, packed, stored, unpacked
from tessera.llm.tokens import tokenizer_definition


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that the documents came with; n_chars, where there is such a column, is that of the text as it is now."""
    left = unpacked(docs, columns)
    return left.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network scores 0.5 or more."""
    network = quality.fit_quality(docs, quality.training_labels(spark, folder))
    return docs.where(quality.quality_of(F.col("text"), network) >= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those that consist of such passages go."""
    left = line_dedup.drop_repeated_lines(packed(docs, "doc_id", "text")).where("removed_lines = 0 OR trim(text) <> ''")
    return _unpacked(left, docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares 80 percent of its five-word shingles."""
    copies = ngram_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the words that ten-word runs of benchmark items cover; those that have no others go."""
    clean = decontamination.find_leaks(packed(docs, "doc_id", "text"), corpus_table(spark, folder, "benchmark"), cleaned=True)
    return _unpacked(clean.where("size(spans) = 0 OR trim(text) <> ''"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality", keep_good_texts),
    ("repeated passages", drop_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
