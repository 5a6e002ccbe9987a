"""Prepares a text corpus for training: from raw documents to packed token windows.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again before the next one. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import read, stored
from shelfwise.llm.decontaminate import drop_contaminated
from shelfwise.llm.exact_dedup import drop_exact_duplicates
from shelfwise.llm.language_id import drop_undetermined
from shelfwise.llm.near_dedup import drop_near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.token_ids import tokenizer_path


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return drop_undetermined(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents' tokens in training windows."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
