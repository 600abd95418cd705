"""Whole-table writes that replace what a table held, written once and safe to fail.

`replace_table` writes to a new folder and then points the table's name there in one step of the
catalog. `write_overwrite_partitioned` keeps a partitioned table at its path: Spark stages the new
partitions and moves them into place when the whole job has succeeded. Either way the written plan
may read the table that it replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.store import clear_partitions, collect_values, has_data, read_partitioned


def replace_table(spark: SparkSession, df: DataFrame, name: str, folder: str) -> DataFrame:
    """Make `df` the contents of table `name`, a view of files in a folder of their own below
    `folder`; returns the table.

    A failure at any step leaves the old contents in force. Their files stay, also for readers that
    have begun with them, until the caller removes folders that no table names."""
    location = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)


def write_overwrite_partitioned(spark: SparkSession, df: DataFrame, path: str, column: str = "dt") -> DataFrame:
    """Replace the table at `path` with `df` partitioned by `column`, one folder per value
    (null in its own folder); partitions of the old table that get no rows are gone.

    A failed write changes nothing. One that stops while old partitions are being emptied is
    completed by writing again."""
    old = collect_values(read_partitioned(spark, path, (column,)), column) if has_data(spark, path) else []
    written = Observation(f"overwrite-{uuid.uuid4().hex}")
    values = F.collect_set(F.struct(F.col(column).alias("value"))).alias("values")
    rows = df.hint("rebalance", column).observe(written, values).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy(column).parquet(path)
    kept = {row.value for row in written.get["values"]}
    clear_partitions(spark, path, df.schema, column, [v for v in old if v not in kept])
    return read_partitioned(spark, path, (column,)).select(*df.columns)
