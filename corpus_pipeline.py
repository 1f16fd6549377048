"""Prepare a text corpus for training: drop poor documents, near copies and benchmark leaks, replace
personal data, then tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written as Parquet and read
back as the next stage's ``docs``, so a lost executor or a failed stage never repeats earlier ones.
All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.llm import byte_bpe, decontamination, near_duplicates, quality, surrogates
from casepanel.llm.tables import table
from casepanel.session import materialize

#: Key of the surrogates; set your own, and keep it secret, for data that leaves the house.
SURROGATE_KEY = "corpus"


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that fail the quality rules."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, data_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies, the one with the smallest id."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark text."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids of each text, and the bytes they stand for."""
    return byte_bpe.tokenized(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last, read back."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
