"""Preparing a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's result to the shared folder before the next one reads it,
so a failed stage starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.llm.common import read_table, written
from ratelake.llm.decontamination import clean_documents
from ratelake.llm.language import identified_documents
from ratelake.llm.near_duplicates import distinct_documents
from ratelake.llm.packing import packed_documents
from ratelake.llm.personal_data import redacted_documents


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no clear language."""
    return identified_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return distinct_documents(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redacted_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into tokens and pack them into sequences."""
    return packed_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
