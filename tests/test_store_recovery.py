"""A keyed store loses no rows: not by retention and trimming, not by stops in the middle of a
run, and not when a new process continues it."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.jobs.syncs import backfill_day_range, sync_entry_point
from tidemark.plans import sync
from tidemark.plans.store import KeyedStore
from tidemark.sources import history as hist
from tidemark.spec import TableSpec, commit_id_of

FIRST = datetime(2024, 1, 1, tzinfo=timezone.utc)
DOC = "_id string, createTime timestamp, updateTime timestamp, name string"


def make_spec(**changes):
    fields = dict(
        spec_name="t", db_name="db", table_name="t", is_partition=True, partition_by="createTime", increment_by="updateTime",
        table_columns=("name", "updateTime"), time_columns=("updateTime",), zone="UTC", key_column="_id",
    )
    return TableSpec(**{k: v for k, v in (fields | changes).items() if k in TableSpec.__dataclass_fields__})


def docs(spark, night, keys=40, months=3):
    """State of a small collection after some nights; each night changes a few documents."""
    rows = []
    for i in range(keys):
        changed = max((n for n in range(night + 1) if i % 10 == n % 10), default=0)
        rows.append((f"k{i:02d}", FIRST + timedelta(days=31 * (i % months)), FIRST + timedelta(days=changed), f"v{changed}"))
    return spark.createDataFrame(rows, DOC)


def run_series(store, spark, nights=10):
    seen = {}
    for n in range(nights):
        at = FIRST + timedelta(days=n)
        run = sync.sync_incremental if n else sync.sync_full
        run(store, docs(spark, n), at, commit_id_of(at))
        sync.expire_history(store)
        sync.trim_runs(store)
        seen[commit_id_of(at)] = spark_rows(store.current())[1]
    return seen


@pytest.mark.parametrize("partitioned", [True, False])
def test_retained_commits_survive_trimming_and_recovery(spark, workdir, partitioned):
    spec = make_spec(is_partition=partitioned)
    seen = run_series(KeyedStore(spark, workdir, spec), spark)
    retained = sorted(seen)[-3:]
    assert KeyedStore(spark, workdir, spec).runs().select("commit_time").distinct().count() <= 8
    for _ in range(2):
        store = KeyedStore(spark, workdir, spec)
        for commit in retained:
            assert spark_rows(store.read_as_of(commit))[1] == seen[commit]
        with pytest.raises(ValueError, match="older than the oldest retained"):
            store.read_as_of(sorted(seen)[-4])
        assert sync.recover(store) == []
        assert spark_rows(store.current())[1] == seen[retained[-1]]


@pytest.mark.parametrize("stopped_at", ["write_changes", "write_current", "append_run"])
def test_a_stopped_full_sync_leaves_the_old_table(spark, workdir, stopped_at, monkeypatch):
    spec = make_spec()
    store = KeyedStore(spark, workdir, spec)
    sync.sync_full(store, docs(spark, 0), FIRST, commit_id_of(FIRST))
    before = spark_rows(store.current())[1]
    write = getattr(KeyedStore, stopped_at)

    def stop(self, *args, **kwargs):
        write(self, *args, **kwargs)
        if stopped_at != "append_run" or "start" in args:
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedStore, stopped_at, stop)
    later = FIRST + timedelta(days=1)
    with pytest.raises(RuntimeError, match="stopped"):
        sync.sync_full(store, docs(spark, 1, keys=10), later, commit_id_of(later))
    monkeypatch.undo()
    again = KeyedStore(spark, workdir, spec)
    assert sync.recover(again) == [commit_id_of(later)]
    assert spark_rows(again.current())[1] == before
    sync.sync_full(again, docs(spark, 1, keys=10), later, commit_id_of(later))
    assert again.current().count() == 10
    assert sync.recover(again) == [] and again.current().count() == 10


def test_commit_ids_must_ascend(spark, workdir):
    store = KeyedStore(spark, workdir, make_spec())
    sync.sync_full(store, docs(spark, 0), FIRST, "20240102000000")
    for commit in ("20240101000000", "20240102000000"):
        with pytest.raises(ValueError, match="does not exceed"):
            sync.sync_incremental(store, docs(spark, 1), FIRST + timedelta(days=1), commit)


@pytest.mark.parametrize("partitioned", [True, False])
def test_new_fields_are_kept_and_conflicts_rejected(spark, workdir, partitioned):
    spec = make_spec(is_partition=partitioned, table_columns=())
    store = KeyedStore(spark, workdir, spec)
    sync.sync_full(store, docs(spark, 0), FIRST, "20240101000000")
    later = docs(spark, 1).withColumn("score", F.lit(7))
    result = sync.sync_incremental(store, later.where("name = 'v1'"), FIRST + timedelta(days=1), "20240102000000")
    table = KeyedStore(spark, workdir, spec).current()
    assert table.where("score = 7").count() == result.rows_written > 0
    assert table.where("score IS NULL").count() == 40 - result.rows_written
    with pytest.raises(TypeError, match="score"):
        conflicting = docs(spark, 2).withColumn("score", F.lit("text"))
        sync.sync_incremental(store, conflicting, FIRST + timedelta(days=2), "20240103000000")
    assert sync.recover(store) == [] and store.current().where("score = 7").count() == result.rows_written


def test_emptied_months_are_no_partitions(spark, workdir):
    store = KeyedStore(spark, workdir, make_spec())
    sync.sync_full(store, docs(spark, 0), FIRST, "20240101000000")
    moved = docs(spark, 1).withColumn("createTime", F.lit(FIRST)).withColumn("updateTime", F.lit(FIRST + timedelta(days=1)))
    sync.sync_incremental(store, moved, FIRST + timedelta(days=1), "20240102000000")
    listed = spark.sql(f"SHOW PARTITIONS {store.spec.catalog_name}").collect()
    assert [r[0] for r in listed] == ["dt=202401"]
    assert spark.table(store.spec.catalog_name).count() == 40


def test_runs_continue_the_table_at_a_location(spark, small, workdir):
    spec, at = ("user_contact",), {"tables": workdir}
    full = sync_entry_point(spark, small, "0", spec, "2024-06-01 00:00:00", "20240601000000", **at).first()
    more = sync_entry_point(spark, small, "1", spec, "2024-06-20 00:00:00", "20240620000000", **at).first()
    latest = sync_entry_point(spark, small, "2", spec, **at).first()
    assert 0 < more.rows_written < full.rows_written
    assert latest.commit_time == more.commit_time == "20240620000000"


def test_a_backfill_continues_where_it_stopped(spark, small, workdir):
    backfill_day_range(spark, small, days=4, table=workdir)
    continued = backfill_day_range(spark, small, days=8, table=workdir)
    assert spark_rows(continued)[1] == spark_rows(backfill_day_range(spark, small, days=8))[1]


def test_a_slow_clock_loses_no_commit(spark, workdir, monkeypatch):
    """A commit repeated after it was discarded counts, though the clock has gone back since."""
    store = KeyedStore(spark, workdir, make_spec())
    sync.sync_full(store, docs(spark, 0), FIRST, "20240101000000")
    store.append_run("20240102000000", "incremental", "start")
    assert sync.recover(store) == ["20240102000000"]

    class SlowClock(datetime):
        @classmethod
        def now(cls, tz=None):
            return datetime.now(tz) - timedelta(minutes=5)

    monkeypatch.setattr("tidemark.plans.store.datetime", SlowClock)
    assert sync.sync_incremental(store, docs(spark, 1), FIRST + timedelta(days=1), "20240102000000").rows_written > 0
    after = spark_rows(store.current())[1]
    assert store.last_finished() == "20240102000000" and sync.recover(store) == []
    assert spark_rows(store.current())[1] == after


def test_reads_and_followers_across_a_second_full_load(spark, workdir):
    store = KeyedStore(spark, workdir, make_spec())
    sync.sync_full(store, docs(spark, 0), FIRST, "20240101000000")
    sync.merge_commit(store, docs(spark, 0).limit(0), "20240102000000", "repair", None, FIRST, removed_keys=spark.createDataFrame([("k00",)], "_id string"))
    sync.sync_full(store, docs(spark, 2).where("_id NOT IN ('k00', 'k01', 'k02')"), FIRST, "20240103000000")
    for read in (store.read_as_of, lambda commit: store.changes_after("20231231000000", commit)):
        with pytest.raises(ValueError, match="older than the oldest retained commit 20240103000000"):
            read("20240102000000")
    sync.expire_history(store, keep_commits=2)
    assert store.oldest_readable() == "20240103000000" and store.read_as_of("20240103000000").count() == 37
    followed = store.changes_after("20240101000000")
    assert {r[0] for r in followed.where("is_deleted").select("_id").collect()} == {"k00", "k01", "k02"}
    assert followed.count() == 40 and store.current().count() == 37


def test_change_ranges_after_retention(spark, workdir):
    store = KeyedStore(spark, workdir, make_spec())
    run_series(store, spark, nights=6)
    commits = sorted(r[0] for r in store.all_runs().select("commit_time").distinct().collect())
    whole = store.changes_after(commits[2], commits[4])
    assert {r[0] for r in whole.select("_record_key").collect()} == {f"k{i:02d}" for i in range(40) if i % 10 in (2, 3, 4)}
    log = spark.read.parquet(store.runs_path)
    assert hist.read_changes_between(store.changes(), log, "t", commits[2], commits[4]).count() == whole.count()
    with pytest.raises(ValueError, match="older than the oldest retained"):
        hist.read_changes_between(store.changes(), log, "t", commits[0], commits[2])


def test_small_commits_leave_stored_rows_in_their_tasks(spark, workdir, monkeypatch):
    """Neither a merge nor retention shuffles the whole table for a batch of a few keys, and a
    retention that was stopped is completed by the next one."""
    plans = []

    def noted(write):
        def wrapper(*args, **kwargs):
            rows = next(a for a in args if isinstance(a, DataFrame))
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return write(*args, **kwargs)

        return wrapper

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before older commits were rewritten")

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        store = KeyedStore(spark, workdir, make_spec())
        for n in range(4):
            at = FIRST + timedelta(days=n)
            with monkeypatch.context() as watched:
                watched.setattr(sync, "keyed_layout", noted(sync.keyed_layout))
                (sync.sync_incremental if n else sync.sync_full)(store, docs(spark, n), at, commit_id_of(at))
        with monkeypatch.context() as stopped:
            stopped.setattr(KeyedStore, "write_changes", stop)
            with pytest.raises(RuntimeError):
                sync.expire_history(store, 2)
        monkeypatch.setattr(KeyedStore, "write_changes", noted(KeyedStore.write_changes))
        r0 = sync.expire_history(store, 1)
    finally:
        spark.conf.set(threshold, usual)
    assert len(plans) == 4 and not any("SortMergeJoin" in plan for plan in plans)
    assert store.changes().where(F.col("_commit_time") <= r0).groupBy("_record_key").count().where("count > 1").isEmpty()
    assert spark_rows(store.read_as_of(r0))[1] == spark_rows(store.current())[1]
