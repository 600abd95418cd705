"""The operations as stages of a corpus pipeline.

Each stage takes `(spark, docs, folder)` and returns documents: `docs` (doc_id, text, source
and further columns) are what the stage before it kept, `folder` holds the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import contamination, mixing, neardup, quality, toxicity
from tidemark.llm.common import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, does not reject."""
    return toxicity.drop_last_category(docs, toxicity.train_on_labels(docs, read_table(spark, folder, "labels")))


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality.keep_readable(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return contamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The final mix: documents repeated or left out to meet the sources' targets."""
    return mixing.write_mix(docs)
