"""Repairs and erasures: what they must leave alone, and that doing them again changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.jobs.common import history_tables, spec_named
from tidemark.operators.timeline import document_states
from tidemark.plans import sync
from tidemark.plans.store import KeyedStore
from tidemark.spec import TableSpec

SPEC = TableSpec(spec_name="s", db_name="madeupdb", table_name="people", is_partition=True)
NOW = "2024-06-01 00:00:00"


def people(spark, *rows):
    """Made-up documents: key, name, month of creation."""
    docs = spark.createDataFrame([*rows], "_id string, name string, month string")
    created = F.to_timestamp(F.concat("month", F.lit("-05 12:00:00")))
    return docs.select("_id", "name", created.alias("createTime"), created.alias("updateTime"))


def test_a_repair_writes_only_differences(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "t"), SPEC)
    sync.sync_full(store, people(spark, ("a", "Ann", "2024-01"), ("b", "Bo", "2024-02"), ("c", None, "2024-03")), NOW, "20240101000000")
    first = spark_rows(store.current())[1]
    mark = store.resume_mark()
    source = people(spark, ("a", "Ann", "2024-01"), ("c", "Cy", "2024-03"), ("d", "Di", "2023-12"))
    assert sync.repair(store, source, NOW, "20240102000000").rows_written == 2
    commits = {r["_id"]: r["_commit_time"][:8] for r in store.current().collect()}
    assert commits == {"a": "20240101", "c": "20240102", "d": "20240102"}
    assert sync.repair(store, source, NOW, "20240103000000").skipped and store.last_finished() == "20240102000000"
    assert store.resume_mark() == mark
    assert spark_rows(store.read_as_of("20240101000000"))[1] == first
    assert {r[0] for r in spark.sql("SHOW PARTITIONS mon_madeupdb.people").collect()} == {"dt=202401", "dt=202403", "dt=202312"}


def test_an_erasure_leaves_other_keys_and_the_mark(spark, small, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "t"), spec_named(spark, small, "user_contact"))
    sync.adopt(store, *history_tables(spark, small))
    mark, last = store.resume_mark(), store.last_finished()
    keys = store.changes().where("userId = 1").select("_record_key").distinct()
    keys = spark.createDataFrame(keys.collect(), keys.schema)
    expected = [spark_rows(t.join(keys, "_record_key", "left_anti").select(*t.columns))[1] for t in (store.current(), store.read_as_of("20240315000000"))]
    for _ in range(2):
        sync.erase_keys(store, keys)
        assert [spark_rows(t)[1] for t in (store.current(), store.read_as_of("20240315000000"))] == expected
    assert (store.resume_mark(), store.last_finished()) == (mark, last)


def test_states_end_at_deletes_and_changes(spark):
    # Made-up captures of one document, one of them twice.
    rows = [(1, "u", "x"), (1, "u", "x"), (2, "u", "x"), (3, "u", None), (4, "d", None), (5, "d", None), (6, "u", None), (7, "u", "x")]
    at = F.to_timestamp(F.format_string("2024-01-0%d 00:00:00", "day"))
    versions = spark.createDataFrame(rows, "day int, op string, name string").select(
        F.lit("k").alias("_id"), "name", F.lit(None).cast("timestamp").alias("createTime"), F.lit(None).cast("timestamp").alias("updateTime"), "op", at.alias("captured_at")
    )
    states = document_states(versions, SPEC).orderBy("valid_from").collect()
    spans = [(r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in states]
    assert spans == [("x", 1, 3), (None, 3, 4), (None, 6, 7), ("x", 7, None)]
