"""From raw documents to a training mix, in stages that each write their documents.

`run(spark, folder)` reads `<folder>/documents.parquet` and the side tables beside it. Every
stage's result is written to the session's shared checkpoint folder and read again by the
next, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import stages
from tidemark.llm.common import read_table, stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.keep_readable),
    ("near-duplicates", stages.drop_near_duplicates),
    ("benchmark-leaks", stages.drop_benchmark_leaks),
    ("mix", stages.mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
