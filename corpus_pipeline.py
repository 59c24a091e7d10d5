"""Turns raw documents into a mixed, tokenized training corpus.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``. Each stage is stored before
the next one reads it, so an executor lost in one stage never repeats the work of those before.
A new run starts from the documents again. All stages but the last return rows with the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm import decontaminate, mixture, near_duplicates, quality, token_files
from tierhouse.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that resemble those labelled as bad."""
    return quality.reject_low_quality(spark, docs, sf_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents to meet the sources' weights, in training order."""
    return mixture.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files in training order; returns where each document lies."""
    return token_files.tokenize_in_stored_order(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
