"""Undoing a commit, moving a table to another zone, restoring its source, and requests by
condition, on small made-up tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.operators import conditions
from tidemark.operators.conditions import Request, apply_requests
from tidemark.operators.delivery import ParquetFolderStore, deliver_documents
from tidemark.operators.stored_times import as_documents, in_zone, unreadable_times
from tidemark.plans import sync
from tidemark.plans.store import KeyedStore
from tidemark.spec import TableSpec

FIRST = datetime(2024, 1, 31, 20, tzinfo=timezone.utc)
SPEC = TableSpec("t", "changesdb", "t", True, "createTime", "updateTime", ("name", "createTime", "updateTime"), ("createTime", "updateTime"))
DOC = "_id string, createTime timestamp, updateTime timestamp, name string"


def commit(store, spark, number, *rows, run=sync.merge_commit):
    docs = spark.createDataFrame([(k, FIRST + timedelta(days=31 * month), FIRST + timedelta(days=number), f"{k}{number}") for k, month in rows], DOC)
    if run is sync.sync_full:
        return run(store, docs, FIRST + timedelta(days=number), f"2024020{number}000000")
    return run(store, docs, f"2024020{number}000000", "incremental", FIRST, FIRST + timedelta(days=number))


def test_undone_commits_leave_later_ones(spark, workdir):
    store = KeyedStore(spark, workdir, SPEC)
    commit(store, spark, 1, ("a", 0), ("b", 0), ("c", 0), run=sync.sync_full)
    commit(store, spark, 2, ("a", 3), ("b", 0), ("new", 3))
    commit(store, spark, 3, ("b", 1))
    before = {c: spark_rows(store.read_as_of(c))[1] for c in ("20240201000000", "20240203000000")}
    mark = store.resume_mark()
    assert sync.undo(store, "20240202000000", "20240204000000").rows_written == 1
    assert {(r._id, r.name, r.dt, r._commit_time[7]) for r in store.current().collect()} == {
        ("a", "a1", "202401", "4"), ("b", "b3", "202403", "3"), ("c", "c1", "202401", "1"),
    }
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {SPEC.catalog_name}").collect()} == {"dt=202401", "dt=202403"}
    assert {c: spark_rows(store.read_as_of(c))[1] for c in before} == before and store.resume_mark() == mark
    assert {r._id for r in store.changes_after("20240203000000").where("is_deleted").collect()} == {"new"}
    assert sync.undo(store, "20240202000000", "20240205000000").skipped and store.last_finished() == "20240204000000"
    with pytest.raises(ValueError, match="no longer kept"):
        sync.undo(store, "20240201000000", "20240205000000")


def test_a_moved_table_goes_on_in_its_new_zone(spark, workdir):
    store = KeyedStore(spark, f"{workdir}/old", SPEC)
    commit(store, spark, 1, ("a", 0), ("b", 1), run=sync.sync_full)
    moved = sync.move_to_zone(store, f"{workdir}/new", "Asia/Shanghai")
    assert {(r._id, r.createTime, r.dt) for r in spark.table(SPEC.catalog_name).collect()} == {
        ("a", "2024-02-01 04:00:00.000", "202402"), ("b", "2024-03-03 04:00:00.000", "202403"),
    }
    assert moved.resume_mark() == store.resume_mark() and store.current().where("dt = '202401'").count() == 1
    commit(moved, spark, 2, ("c", 0))
    assert moved.current().where("_id = 'c'").first().updateTime == "2024-02-03 04:00:00.000"


STORED = "_commit_time string, _record_key string, _partition_path string, _id string, createTime string, updateTime string, name string, dt string"


def test_unreadable_times_are_reported(spark):
    times = ["2024-01-31 20:00:00.001", "2024-02-30 00:00:00.000", "soon", "", None]
    rows = spark.createDataFrame([("1", str(i), "202401", str(i), t, None, " x ", None if t is None else "202401") for i, t in enumerate(times)], STORED)
    assert {tuple(r) for r in unreadable_times(rows, SPEC, ["_id"]).collect()} == {(str(i), "createTime", times[i]) for i in (1, 2, 3)}
    documents = as_documents(rows, SPEC)
    assert documents.columns == ["_id", "createTime", "updateTime", "name"]
    assert {r._id.oid for r in documents.where("createTime IS NOT NULL").collect()} == {"0"}
    assert [tuple(r)[1:] for r in in_zone(rows, SPEC, "Asia/Shanghai").select("_id", "createTime", "dt", "_partition_path").orderBy("_id").collect()] == [
        ("2024-02-01 04:00:00.001", "202402", "202402"), *((t, "202401", "202401") for t in times[1:4]), (None, None, "default"),
    ]


def test_each_time_text_is_read_once(spark):
    rows = spark.createDataFrame([("1", "a", "202401", "a", "2024-01-31 20:00:00.001", None, "x", "202401")], STORED)
    plan = in_zone(rows, SPEC, "Asia/Shanghai")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(SPEC.time_columns) and "regexp_extract" not in plan


def test_documents_are_delivered_once(spark, workdir):
    documents = spark.range(25).select(F.struct(F.format_string("k%03d", "id").alias("oid")).alias("_id"), "id")
    for shuffled in (documents, documents.repartition(5)):
        receipts = deliver_documents(shuffled, ParquetFolderStore(workdir), "_id.oid", batch_size=10).collect()
        assert sum(r.n_documents for r in receipts) == 25 and max(r.n_documents for r in receipts) <= 10
        assert sorted(pq.read_table(workdir).column("id").to_pylist()) == list(range(25))
    assert deliver_documents(documents.limit(0), ParquetFolderStore(workdir), "_id.oid").count() == 0


def test_requests_by_condition_follow_each_other(spark):
    rng = random.Random(4)
    docs = [(f"{i:02d}", rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "a ", "b"])) for i in range(40)]
    target = spark.createDataFrame(docs, "_id string, n int, s string")
    requests = [
        Request("delete_many", conditions.none_of("s", "a", "b")), Request("update_one", "n = 3", {"s": "new", "n": None}),
        Request("update_many", "n > 1", {"n": 9}), Request("delete_one", conditions.is_not("n", 9)), Request("replace_one", "s = 'a'", {"n": 5}),
        Request("delete_one", "n = 100"), Request("update_one", F.col("s") == "new", {"s": "newer"}),
    ]
    left = {k: [n, s] for k, n, s in docs if s in ("a", "b")}
    left[min(k for k, (n, _) in left.items() if n == 3)] = [None, "new"]
    left = {k: [9 if n and n > 1 else n, s] for k, (n, s) in left.items()}
    del left[min(k for k, (n, _) in left.items() if n != 9)]
    left[min(k for k, (_, s) in left.items() if s == "a")] = [5, None]
    for key in sorted(k for k, (_, s) in left.items() if s == "new")[:1]:
        left[key][1] = "newer"
    assert {r._id: [r.n, r.s] for r in apply_requests(target, requests).collect()} == left
    with pytest.raises(ValueError, match="no such fields: x"):
        apply_requests(target, [Request("update_one", "n = 1", {"x": 1})])
