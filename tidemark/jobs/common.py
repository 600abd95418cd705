"""Shared plumbing of the ready-made jobs: table reading and default parameters.

Each ready-made job takes a session and the folder that holds the replication tables as
`<folder>/<table>.parquet`, plus keyword parameters whose defaults describe a typical run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import TableSpec, load_spec

# The instant at which the collections are taken when a job is not told otherwise.
DEFAULT_CUTOFF = "2024-07-01 00:00:00"
DEFAULT_COMMIT = "20240701000000"
CONTACT_SPEC = "user_contact"
APP_SPEC = "app_summary"
APP_SPEC_ZONED = "app_summary_cn"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def contact_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_versions")


def app_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_versions")


def history_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "contact_history"), read_table(spark, folder, "commit_log")


def spec_named(spark: SparkSession, folder: str, name: str) -> TableSpec:
    return load_spec(read_table(spark, folder, "sync_specs"), name)
