"""Laws of the keyed store: retention keeps retained reads, repeating an upsert changes no
data, untouched partitions keep their files, an interrupted commit is recovered, and the
replication plans run without Python and without pairwise joins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.jobs import job
from tidemark.jobs.common import contact_versions, history_tables, spec_named
from tidemark.jobs.merges import recent_batch
from tidemark.plans import sync
from tidemark.plans.store import KeyedStore
from tidemark.sources import history as hist


@pytest.fixture()
def adopted(spark, small, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "user_contact"), spec_named(spark, small, "user_contact"))
    history, log = history_tables(spark, small)
    sync.adopt(store, history, log)
    return store


def finished_ids(store):
    runs = store.runs().where((F.col("event") == "finish") & (F.col("table_name") == "user_contact"))
    return sorted(r[0] for r in runs.select("commit_time").distinct().collect())


def test_retention_keeps_reads_at_retained_commits(spark, adopted):
    retained = finished_ids(adopted)[-3:]
    before = {c: spark_rows(hist.read_as_of(adopted.changes(), adopted.runs(), "user_contact", c))[1] for c in retained}
    r0 = sync.expire_history(adopted, 3)
    assert r0 == retained[0]
    for c in retained:
        assert spark_rows(hist.read_as_of(adopted.changes(), adopted.runs(), "user_contact", c))[1] == before[c]
    older = adopted.changes().where(F.col("_commit_time") < r0)
    assert older.groupBy("_record_key").count().where("count > 1").count() == 0


def test_repeated_upsert_changes_no_data(spark, small, adopted):
    docs = recent_batch(contact_versions(spark, small), "2024-06-01 00:00:00")
    sync.merge_commit(adopted, docs, "20240701000000", "upsert", "2024-06-01 00:00:00", "2024-07-01 00:00:00")
    first = spark_rows(adopted.current().drop("_commit_time"))[1]
    sync.merge_commit(adopted, docs, "20240701000001", "upsert", "2024-06-01 00:00:00", "2024-07-01 00:00:00")
    second = adopted.current()
    assert spark_rows(second.drop("_commit_time"))[1] == first
    assert second.groupBy("_id").count().where("count > 1").count() == 0


def partition_files(path):
    out = {}
    for d in os.listdir(path):
        if d.startswith("dt="):
            out[d] = sorted(
                (f, os.stat(os.path.join(path, d, f)).st_mtime_ns) for f in os.listdir(os.path.join(path, d))
            )
    return out


def test_untouched_partitions_keep_their_files(spark, small, adopted):
    docs = recent_batch(contact_versions(spark, small), "2024-06-20 00:00:00")
    batch_keys = {r[0] for r in docs.select(F.col("_id.oid")).collect()}
    current = adopted.current()
    old_dts = {r["dt"] for r in current.where(F.col("_id").isin(list(batch_keys))).select("dt").collect()}
    before = partition_files(adopted.current_path)
    sync.merge_commit(adopted, docs, "20240701000000", "upsert", "2024-06-20 00:00:00", "2024-07-01 00:00:00")
    after = partition_files(adopted.current_path)
    new_dts = {r["dt"] for r in adopted.current().where(F.col("_commit_time") == "20240701000000").select("dt").collect()}
    touched = {f"dt={d}" if d is not None else "dt=__HIVE_DEFAULT_PARTITION__" for d in old_dts | new_dts}
    untouched = set(before) - touched
    assert untouched, "the batch should leave some months alone"
    for d in untouched:
        assert after.get(d) == before[d]


def test_interrupted_commit_is_recovered(spark, small, adopted, monkeypatch):
    base = spark_rows(adopted.current())[1]
    docs = recent_batch(contact_versions(spark, small), "2024-06-01 00:00:00")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after writing the change table")

    monkeypatch.setattr(sync, "_merge_partitioned", stop)
    with pytest.raises(RuntimeError):
        sync.merge_commit(adopted, docs, "20240701000000", "upsert", "2024-06-01 00:00:00", "2024-07-01 00:00:00")
    monkeypatch.undo()
    assert "20240701000000" not in finished_ids(adopted)
    assert sync.recover(adopted) == ["20240701000000"]
    assert spark_rows(adopted.current())[1] == base
    assert sync.recover(adopted) == []
    sync.merge_commit(adopted, docs, "20240701000000", "upsert", "2024-06-01 00:00:00", "2024-07-01 00:00:00")
    assert "20240701000000" in finished_ids(adopted)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")
NATIVE_JOBS = [
    "normalize_documents", "dedup_latest", "validate_versions", "read_snapshot", "read_changes_between",
    "diff_commits", "classify_changes", "upsert_newer_wins", "probable_key_lookup", "format_iso_zoned",
    "format_timestamps", "parse_timestamps", "day_bounds_utc", "bulk_update_one", "bulk_delete_one",
    "parse_document_dump", "infer_collection_schema",
]


PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_plans_run_without_python_or_pairwise_joins(spark, small, name):
    plan = job(name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIRWISE_NODES)
