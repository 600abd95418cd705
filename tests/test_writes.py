"""Whole-table writes and catalog registration on made-up rows: overwriting a path with data
read from that same path, emptied partitions, null partitions, and re-registration."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.plans.store import read_partitioned, register_table
from tidemark.plans.writes import replace_table, write_overwrite_partitioned
from tidemark.spec import TableSpec


def failing(rows):
    """The rows, of which the last cannot be computed."""
    return rows.withColumn("_id", F.when(F.col("_id") == "c", F.raise_error(F.lit("broken row"))).otherwise(F.col("_id")))


def test_a_table_is_replaced_at_once_or_not_at_all(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path), spark.range(100).withColumn("v", F.col("id") * 2)
    assert replace_table(spark, rows, "replaced_rows", path).count() == 100
    assert replace_table(spark, spark.table("replaced_rows").where("id < 60").drop("v"), "replaced_rows", path).columns == ["id"]
    broken = spark.createDataFrame([("a",), ("c",)], "_id string")
    with pytest.raises(PySparkException, match="broken row"):
        replace_table(spark, failing(broken), "replaced_rows", path)
    monkeypatch.setattr(type(spark), "sql", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        replace_table(spark, rows, "replaced_rows", path)
    monkeypatch.undo()
    assert spark.table("replaced_rows").count() == 60
    spark.sql("DROP VIEW replaced_rows")


def test_partitioned_overwrite_drops_emptied_and_keeps_null_partition(spark, tmp_path):
    path = str(tmp_path / "p")
    first = spark.createDataFrame([("a", "202401"), ("b", "202402"), ("c", None)], "_id string, dt string")
    write_overwrite_partitioned(spark, first, path)
    with pytest.raises(PySparkException, match="broken row"):
        write_overwrite_partitioned(spark, failing(first), path)
    assert read_partitioned(spark, path, ("dt",)).count() == 3
    second = read_partitioned(spark, path, ("dt",)).where("_id <> 'b'").withColumn("dt", F.when(F.col("_id") == "a", "202403"))
    back = write_overwrite_partitioned(spark, second, path)
    rows = {r["_id"]: r["dt"] for r in back.collect()}
    assert rows == {"a": "202403", "c": None}
    assert back.schema["dt"].dataType.simpleString() == "string"
    assert sorted(p.parent.name for p in (tmp_path / "p").rglob("*.parquet")) == ["dt=202403", "dt=__HIVE_DEFAULT_PARTITION__"]


def test_registering_again_shows_new_partitions_only(spark, tmp_path):
    spec = TableSpec(spec_name="s", db_name="madeupdb", table_name="t", is_partition=True)
    path = str(tmp_path / "cur")
    first = spark.createDataFrame([("a", "202401"), ("b", "202402")], "_id string, dt string")
    write_overwrite_partitioned(spark, first, path)
    name = register_table(spark, spec, path, first.schema)
    assert {r["dt"] for r in spark.table(name).select("dt").distinct().collect()} == {"202401", "202402"}
    second = spark.createDataFrame([("a", "202405"), ("c", None)], "_id string, dt string")
    write_overwrite_partitioned(spark, second, path)
    register_table(spark, spec, path, second.schema)
    counts = {r["dt"]: r["n"] for r in spark.table(name).groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"202405": 1, None: 1}
