"""Replication runs against a keyed store: full sync, incremental sync, day backfill,
recovery after an interrupted run, and retention.

Every run takes the source collection as a DataFrame of raw documents (fields as captured,
instants as timestamps), so any Spark-readable source works. Row counts and the new mark are
gathered by an `Observation` on the batch while it is written, so the batch is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import reconcile, upsert_by_key
from tidemark.operators.normalize import DEFAULT_PARTITION_PATH, normalize_documents, stamp_lineage
from tidemark.operators.stored_times import in_zone
from tidemark.plans.increments import few_enough
from tidemark.plans.store import (
    LOG_COLUMNS,
    MAX_SMALL_FILES,
    lineage_first,
    KeyedStore,
    clear_partitions,
    collect_values,
    has_data,
    in_values,
    keyed_layout,
    remove_own_folder,
    small_files,
)
from tidemark.sources import history as hist
from tidemark.sources.collection import in_closed_range, in_day, key_text
from tidemark.spec import check_commit_id, collected_instant, instant, parse_day_arg


@dataclass(frozen=True)
class RunResult:
    commit: str
    mode: str
    rows_written: int
    mark: datetime | None
    skipped: bool = False


def _cap(mark, limit):
    """A mark collected from Spark, capped at the run's clock."""
    if mark is None:
        return None
    return min(collected_instant(mark), instant(limit))


def _observed(docs: DataFrame, spec, name: str):
    obs = Observation(name)
    inc = spec.increment_by
    metrics = [F.count(F.lit(1)).alias("n")]
    metrics.append(F.max(inc).alias("mark") if inc in docs.columns else F.lit(None).alias("mark"))
    return docs.observe(obs, *metrics), obs


def _is_empty_extract(docs: DataFrame) -> bool:
    return len(docs.columns) == 0


def check_next_commit(store: KeyedStore, commit: str) -> None:
    """Commit ids order the history, so each must exceed the last finished one."""
    check_commit_id(commit)
    last = store.last_finished() if store.exists() else None
    if last is not None and commit <= last:
        raise ValueError(f"commit {commit} does not exceed the last finished commit {last}")


def check_types(stored: DataFrame, batch: DataFrame) -> None:
    """Raises if a field of the batch has another type than in the table."""
    known = {f.name: f.dataType for f in stored.schema.fields}
    for f in batch.schema.fields:
        if f.name in known and known[f.name] != f.dataType:
            raise TypeError(f"{f.name} is {f.dataType.simpleString()}, in the table {known[f.name].simpleString()}")


def sync_full(store: KeyedStore, docs: DataFrame, cutoff, commit: str) -> RunResult:
    """Replace the table and its change history with one commit of every document.

    The batch is normalized once and written to the change table; the current table is then
    written from that commit's rows, so the source is read a single time. Earlier commits are
    dropped only after the finish record: until then `recover` brings the old table back, and
    from then on the new commit counts as the start of the history. Keys of earlier commits that
    the collection no longer has are recorded as removed, so that copies of the table can follow.
    """
    check_next_commit(store, commit)
    spec = store.spec
    earlier = store.finished_changes() if store.last_finished() and has_data(store.spark, store.changes_path) else None
    store.append_run(commit, "full", "start", None, instant(cutoff))
    if _is_empty_extract(docs):
        docs = store.spark.createDataFrame([], f"{spec.key_column} string")
    observed, obs = _observed(docs, spec, f"full_{commit}_{id(store)}")
    batch = stamp_lineage(normalize_documents(observed, spec), commit, spec)
    store.write_changes(batch)
    m = obs.get
    if int(m.get("n") or 0) > 0:
        written = store.changes().where(F.col("_commit_time") == commit)
        store.write_current(written)
        if earlier is not None:
            gone = earlier.join(written, "_record_key", "left_anti").select(F.col("_record_key").alias(spec.key_column)).distinct()
            store.add_changes(_removals(gone, commit, spec))
    else:
        store.write_current(store.spark.createDataFrame([], batch.schema))
    mark = _cap(m.get("mark"), cutoff)
    store.append_run(commit, "full", "finish", None, instant(cutoff), mark, int(m.get("n") or 0))
    if int(m.get("n") or 0) > 0:
        older = [c for c in collect_values(store.changes(), "_commit_time") if c != commit]
        clear_partitions(store.spark, store.changes_path, _changes_schema(store), "_commit_time", older)
    store.register()
    return RunResult(commit, "full", int(m.get("n") or 0), mark)


def merge_commit(
    store: KeyedStore,
    docs: DataFrame,
    commit: str,
    mode: str,
    begin,
    end,
    carried_mark=None,
    removed_keys: DataFrame | None = None,
) -> RunResult:
    """Apply one batch of raw documents as commit `commit`.

    The batch goes to the change table first. An empty batch stops there: no run records,
    no table change, the mark stays. Otherwise only the current partitions that gain, lose
    or change rows are rewritten, and partitions left without rows are emptied. Fields that the
    table lacks are added to it, null in earlier rows; a field of another type raises an error
    before anything is written.

    `removed_keys` (one column named like the key) lists keys to take out of the table in
    the same commit, for sources that report hard deletes; without it keys never go. The
    change table records each as a row without data.
    """
    check_next_commit(store, commit)
    spec = store.spec
    if _is_empty_extract(docs):
        return RunResult(commit, mode, 0, store.resume_mark(), skipped=True)
    observed, obs = _observed(docs, spec, f"{mode}_{commit}_{id(store)}")
    batch = stamp_lineage(normalize_documents(observed, spec), commit, spec)
    if store.has_current():
        check_types(store.current(), batch)
    removing = removed_keys is not None and not removed_keys.isEmpty()
    if removing:
        batch = batch.unionByName(_removals(removed_keys, commit, spec), allowMissingColumns=True)
    store.write_changes(batch)
    m = obs.get
    n = int(m.get("n") or 0)
    if n == 0 and not removing:
        return RunResult(commit, mode, 0, store.resume_mark(), skipped=True)
    store.append_run(commit, mode, "start", instant(begin) if begin else None, instant(end))
    written = store.changes().where((F.col("_commit_time") == commit) & F.col(spec.key_column).isNotNull())
    gone = removed_keys if removing else None
    if not store.has_current():
        if n > 0:
            store.write_current(written)
    elif spec.is_partition:
        _merge_partitioned(store, written, gone)
    else:
        _merge_whole(store, written, gone)
    mark = carried_mark if mode in ("day", "repair") else _cap(m.get("mark"), end)
    store.append_run(commit, mode, "finish", instant(begin) if begin else None, instant(end), mark, n)
    store.register()
    return RunResult(commit, mode, n, mark)


def _removals(keys: DataFrame, commit: str, spec) -> DataFrame:
    return keys.select(
        F.lit(commit).alias("_commit_time"),
        F.col(spec.key_column).cast("string").alias("_record_key"),
        F.lit(DEFAULT_PARTITION_PATH if spec.is_partition else "").alias("_partition_path"),
    )


def _merge_partitioned(store: KeyedStore, written: DataFrame, removed: DataFrame | None = None) -> None:
    """Rewrite only touched months: the batch's months and the old months of batch keys
    (and of removed keys).

    The keys of a usual batch are sent to every task. The stored rows then go from their month's
    old files to its new ones without a shuffle, until many small files have come together."""
    key = store.spec.key_column
    current = store.current()
    batch_keys = written.select(key)
    if removed is not None:
        batch_keys = batch_keys.unionByName(removed.select(key))
    in_place = few_enough(batch_keys, key)
    batch_keys = F.broadcast(batch_keys) if in_place else batch_keys
    old_dts = collect_values(current.select(key, "dt").join(batch_keys, key, "left_semi"), "dt")
    touched = sorted(set(old_dts) | set(collect_values(written, "dt")), key=lambda v: (v is None, v))
    if not touched:
        return
    in_place = in_place and small_files(store.spark, store.current_path) <= MAX_SMALL_FILES * len(touched)
    written = written.hint("rebalance", "dt") if in_place else written
    survivors = current.where(in_values("dt", touched)).join(batch_keys, key, "left_anti")
    new_rows = lineage_first(survivors.unionByName(written, allowMissingColumns=True))
    obs = Observation(f"touched_{id(new_rows)}")
    observed = new_rows.observe(
        obs,
        F.collect_set("dt").alias("dts"),
        F.max(F.when(F.col("dt").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("has_null"),
    )
    layout = keyed_layout(observed, key, "dt", rebalance=not in_place)
    layout.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(store.current_path)
    store.forget_schema(store.current_path)
    m = obs.get
    present = set(m.get("dts") or [])
    if m.get("has_null"):
        present.add(None)
    emptied = [v for v in touched if v not in present]
    clear_partitions(store.spark, store.current_path, store.current().schema, "dt", emptied)


def _merge_whole(store: KeyedStore, written: DataFrame, removed: DataFrame | None = None) -> None:
    """Unpartitioned table: stage the merged table, then replace the table from the stage."""
    key = store.spec.key_column
    current = store.current()
    if removed is not None:
        current = current.join(removed.select(key), key, "left_anti")
    added = [f for f in written.schema.fields if f.name not in current.columns]
    current = current.withColumns({f.name: F.lit(None).cast(f.dataType) for f in added}) if added else current
    merged = upsert_by_key(current, written, key)
    stage = store.staging_path("current")
    keyed_layout(merged, key).parquet(stage)
    store.forget_schema(store.current_path)
    keyed_layout(store.spark.read.parquet(stage), key).mode("overwrite").parquet(store.current_path)
    remove_own_folder(store.spark, stage)


def sync_incremental(store: KeyedStore, docs: DataFrame, now, commit: str) -> RunResult:
    """Upsert every document whose ordering value lies in `[mark, now]`, both inclusive.

    The lower bound is inclusive, so rows sharing the mark's millisecond are written again
    rather than missed. A table without a finished commit gets a full sync instead.
    """
    mark = store.resume_mark() if store.exists() else None
    if mark is None and not _has_finished(store):
        return sync_full(store, docs, now, commit)
    inc = store.spec.increment_by
    if _is_empty_extract(docs):
        return RunResult(commit, "incremental", 0, mark, skipped=True)
    if mark is None:
        batch = docs.where(F.col(inc) <= F.lit(instant(now)))
    else:
        batch = docs.where(in_closed_range(inc, mark, now))
    return merge_commit(store, batch, commit, "incremental", mark, now)


def sync_day(store: KeyedStore, docs: DataFrame, day: str, commit: str) -> RunResult:
    """Backfill one local day `[day 00:00, next day 00:00)`; the recorded mark is carried over."""
    d = parse_day_arg(day)
    mark = store.resume_mark()
    if _is_empty_extract(docs):
        return RunResult(commit, "day", 0, mark, skipped=True)
    batch = docs.where(in_day(store.spec.increment_by, d, store.spec.zone))
    begin = datetime(d.year, d.month, d.day)
    end = begin + timedelta(days=1)
    return merge_commit(store, batch, commit, "day", begin, end, carried_mark=mark)


def repair(store: KeyedStore, docs: DataFrame, now, commit: str) -> RunResult:
    """Bring the table in line with `docs`, the whole collection at `now`, in one commit.

    Documents that are missing or differ in any column are written and keys that the collection
    lacks are removed; all other rows stay, lineage included. Change times decide nothing, so
    the mark stays too. A table without differences gets no commit.
    """
    key = store.spec.key_column
    differing = reconcile(store.current(), normalize_documents(docs, store.spec), key).select(key, "status").checkpoint()
    wanted = differing.where("status <> 'extra'").select(F.col(key).alias("_differs"))
    batch = docs.join(wanted, key_text(docs, key) == F.col("_differs"), "left_semi")
    extra = differing.where("status = 'extra'").select(key)
    return merge_commit(store, batch, commit, "repair", None, now, store.resume_mark(), extra)


def undo(store: KeyedStore, undone: str, commit: str) -> RunResult:
    """Take back what one commit did, in a new commit, and keep what later ones wrote.

    Rows that the table still has from `undone` give way to their key's earlier state, or are
    removed if there was none. Reads as of earlier commits do not change, nor does the mark. If
    the commit left nothing in the table, nothing is written. A commit whose earlier states are no
    longer kept raises.
    """
    check_next_commit(store, commit)
    store.check_readable(undone)
    mark = store.resume_mark()
    key = store.spec.key_column
    changes = store.finished_changes()
    left = store.current().where(F.col("_commit_time") == undone).select("_record_key").checkpoint()
    if left.isEmpty():
        return RunResult(commit, "undo", 0, mark, skipped=True)
    if undone == store.oldest_readable():
        raise ValueError(f"the states before commit {undone} are no longer kept")
    earlier = store.state_after(changes.where(F.col("_commit_time") < undone).join(left, "_record_key", "left_semi"))
    restored = earlier.withColumn("_commit_time", F.lit(commit)).checkpoint()
    gone = left.join(restored, "_record_key", "left_anti").select(F.col("_record_key").alias(key))
    store.write_changes(restored.unionByName(_removals(gone, commit, store.spec), allowMissingColumns=True))
    store.append_run(commit, "undo", "start")
    merge = _merge_partitioned if store.spec.is_partition else _merge_whole
    merge(store, store.changes().where((F.col("_commit_time") == commit) & F.col(key).isNotNull()), gone)
    n = restored.count()
    store.append_run(commit, "undo", "finish", mark=mark, n_rows=n)
    store.register()
    return RunResult(commit, "undo", n, mark)


def move_to_zone(store: KeyedStore, base: str, zone: str) -> KeyedStore:
    """A copy of the store at `base` with all times and months of its whole history in `zone`.

    The catalog entry then points to the copy; until that last step, and after a failure, the
    old store is the table, and it stays as it is. Marks are instants and carry over."""
    moved = KeyedStore(store.spark, base, replace(store.spec, zone=zone))
    moved.write_changes(in_zone(store.changes(), store.spec, zone), replace_all=True)
    moved.import_runs(store.spark.read.parquet(store.runs_path))
    moved.write_current(moved.state_after(moved.finished_changes()))
    moved.register()
    return moved


def erase_keys(store: KeyedStore, keys: DataFrame) -> None:
    """Remove all rows of the given keys (`_record_key`) for good: from the current table and
    from every commit of the change table, finished or not. Run records and the mark stay.

    Only months and commits that hold such rows are rewritten. An erasure that was stopped is
    completed by running it again with the same keys.
    """
    keys = keys.select("_record_key").distinct().checkpoint()
    if store.has_current():
        merge = _merge_partitioned if store.spec.is_partition else _merge_whole
        merge(store, store.current().limit(0), keys.select(F.col("_record_key").alias(store.spec.key_column)))
    changes = store.changes()
    commits = collect_values(changes.join(keys, "_record_key", "left_semi"), "_commit_time")
    if not commits:
        return
    obs = Observation(f"erase_{id(keys)}")
    left = changes.where(in_values("_commit_time", commits)).join(keys, "_record_key", "left_anti")
    store.write_changes(left.observe(obs, F.collect_set("_commit_time").alias("kept")))
    emptied = sorted(set(commits) - set(obs.get.get("kept") or []))
    clear_partitions(store.spark, store.changes_path, _changes_schema(store), "_commit_time", emptied)
    store.register()


def _has_finished(store: KeyedStore) -> bool:
    return store.exists() and bool(
        store.runs().where((F.col("event") == "finish") & (F.col("table_name") == store.spec.table_name)).limit(1).collect()
    )


def adopt(
    store: KeyedStore, history: DataFrame, run_log: DataFrame, as_found: bool = False, unfinished: bool = False
) -> None:
    """Take over an existing change table and run log, then rebuild the current table.

    By default only finished commits are copied, and the finish record of the latest one gets
    its high-water mark, computed once here so later runs read it from the log. With
    `as_found` everything is copied as it is, unfinished commits included, for `recover`.
    `unfinished` keeps the rows and records of unfinished commits beside the others.
    """
    table = store.spec.table_name
    log = run_log.where(F.col("table_name") == table)
    if as_found:
        store.write_changes(history, replace_all=True)
        store.import_runs(
            log.select(*LOG_COLUMNS, F.lit(None).cast("timestamp").alias("mark"), F.lit(None).cast("bigint").alias("n_rows"))
        )
        recover(store)
        return
    rows = history if unfinished else hist.finished_rows(history, run_log, table)
    store.write_changes(lineage_first(rows), replace_all=True)
    mark = hist.high_water_mark(store.changes(), log, table, store.spec.increment_by, store.spec.zone).select(
        F.col("commit_time").alias("_c"), F.col("mark").alias("_mark"), F.lit("finish").alias("_e")
    )
    finished = log.where(F.col("event") == "finish").select("commit_time").distinct()
    runs = log if unfinished else log.join(finished, "commit_time", "left_semi")
    with_mark = runs.join(
        F.broadcast(mark), (runs["commit_time"] == mark["_c"]) & (runs["event"] == mark["_e"]), "left"
    ).select(*LOG_COLUMNS, F.col("_mark").alias("mark"), F.lit(None).cast("bigint").alias("n_rows"))
    store.import_runs(with_mark)
    store.write_current(store.state_after(store.finished_changes()))
    store.register()


def recover(store: KeyedStore) -> list[str]:
    """Discard commits that never finished and rebuild the current table from finished rows.

    Returns the discarded commit ids. Running it again changes nothing.
    """
    runs = store.all_runs().where(F.col("table_name") == store.spec.table_name)
    finished = set(collect_values(runs.where(F.col("event") == "finish"), "commit_time"))
    in_changes = set(collect_values(store.changes(), "_commit_time")) if has_data(store.spark, store.changes_path) else set()
    unfinished = sorted((in_changes | set(collect_values(runs, "commit_time"))) - finished)
    clear_partitions(store.spark, store.changes_path, _changes_schema(store) if in_changes else None, "_commit_time", sorted(in_changes - finished))
    for commit in unfinished:
        store.append_run(commit, "recover", "discard")
    if not in_changes & finished:
        return unfinished
    current = store.state_after(store.finished_changes())
    store.write_current(current)
    store.register()
    return unfinished


def _changes_schema(store: KeyedStore):
    return store.changes().schema


def expire_history(store: KeyedStore, keep_commits: int = 3) -> str | None:
    """Drop change rows no longer needed to read any of the newest `keep_commits` finished
    commits. Returns r0, the oldest retained commit.

    A row at commit c survives if c >= r0, or if c is its key's greatest finished commit at
    or before r0. Only partitions older than r0 are rewritten; unfinished commits go.

    What an earlier call kept was the newest of its key then, so only commits after that call's
    r0 can replace it. A call that was stopped leaves no "expired" record and is not relied on.
    """
    runs = store.all_runs().where((F.col("table_name") == store.spec.table_name) & (F.col("event") == "finish"))
    finished = sorted(collect_values(runs, "commit_time"), reverse=True)
    in_changes = set(collect_values(store.changes(), "_commit_time"))
    unfinished = sorted(in_changes - set(finished))
    if len(finished) < keep_commits:
        clear_partitions(store.spark, store.changes_path, _changes_schema(store), "_commit_time", unfinished)
        return None
    r0 = max(finished[keep_commits - 1], store.last_finished("full") or "")
    done = store.last_expired()
    store.append_run(r0, "retention", "expire")
    older_commits = sorted(c for c in in_changes if c < r0 and c in set(finished))
    if not older_commits:
        clear_partitions(store.spark, store.changes_path, _changes_schema(store), "_commit_time", unfinished)
        store.append_run(r0, "retention", "expired")
        return r0
    rows = store.finished_changes().where(F.col("_commit_time") <= F.lit(r0))
    later = rows.where(F.col("_commit_time") > F.lit(max(older_commits[0], done or "")))
    last = later.groupBy(F.col("_record_key").alias("_key")).agg(F.max("_commit_time").alias("_last"))
    last = F.broadcast(last) if few_enough(later, "_record_key") else last
    older = rows.where(F.col("_commit_time") < F.lit(r0))
    survivors = older.join(last, (F.col("_record_key") == F.col("_key")) & (F.col("_commit_time") < F.col("_last")), "left_anti")
    obs = Observation(f"expire_{id(rows)}")
    observed = survivors.observe(obs, F.collect_set("_commit_time").alias("kept"))
    store.write_changes(observed)
    kept = set(obs.get.get("kept") or [])
    gone = [c for c in older_commits if c not in kept] + unfinished
    clear_partitions(store.spark, store.changes_path, _changes_schema(store), "_commit_time", gone)
    store.append_run(r0, "retention", "expired")
    return r0


def trim_runs(store: KeyedStore, keep: int = 5, above: int = 8) -> None:
    """Cut the run log to the newest `keep` commits once it holds more than `above`; a log
    within the limit is left as it is. The store still knows which older commits finished."""
    commits = sorted(collect_values(store.runs(), "commit_time"), reverse=True)
    if len(commits) > above:
        store.append_run(commits[keep - 1], "retention", "trim")


def trim_log(runs: DataFrame, keep: int = 5, above: int = 8) -> DataFrame:
    """Run-log rows left after trimming, per table, to its newest `keep` commit ids when it
    has more than `above` distinct ones; unfinished commits count like finished ones."""
    ids = runs.select("table_name", "commit_time").distinct()
    w = Window.partitionBy("table_name")
    ranked = ids.select(
        "table_name",
        "commit_time",
        F.dense_rank().over(w.orderBy(F.col("commit_time").desc())).alias("_r"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    kept = ranked.where((F.col("_n") <= above) | (F.col("_r") <= keep)).select("table_name", "commit_time")
    return runs.join(kept, ["table_name", "commit_time"], "left_semi")

