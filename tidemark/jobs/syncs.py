"""Ready-made replication runs. Each returns the resulting table read back from disk.

Runs with a `table` argument (`tables`, where there are several) keep their keyed store at
that location and continue it the next time. Without one, and in all other jobs, the store
goes to a fresh workspace folder under the session's shared scratch root.

Jobs that continue an existing table first adopt the given change table and run log into
the workspace (`tidemark.plans.sync.adopt`), which also rebuilds the current table from the
finished commits, then run on top of it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import day_begin
from tidemark.jobs.common import (
    APP_SPEC,
    APP_SPEC_ZONED,
    CONTACT_SPEC,
    DEFAULT_COMMIT,
    DEFAULT_CUTOFF,
    history_tables,
    read_table,
    spec_named,
)
from tidemark.plans import sync as runs
from tidemark.plans.increments import candidate_versions
from tidemark.plans.store import KeyedStore, collect_values, new_workspace
from tidemark.plans.writes import replace_table
from tidemark.plans.writes import write_overwrite_partitioned as write_replacing_partitioned
from tidemark.jobs.documents import spec_fields
from tidemark.operators.normalize import normalize_documents
from tidemark.operators.stored_times import unreadable_times
from tidemark.sources.collection import collection_at, in_day
from tidemark.spec import TableSpec, commit_id_of, instant, load_specs, parse_day_arg

SOURCE_TABLES = {"user_contact": "contact_versions", "app_summary": "app_versions"}


def _store(spark: SparkSession, spec: TableSpec, label: str, table: str | None = None) -> KeyedStore:
    return KeyedStore(spark, table.rstrip("/") if table else new_workspace(spark, label), spec)


def _source_docs(spark: SparkSession, folder: str, spec: TableSpec, cutoff, changed: Column | None = None) -> DataFrame:
    """The source collection of `spec` at `cutoff`; given a condition on the change time, at
    least the documents that meet it."""
    source = SOURCE_TABLES.get(spec.table_name)
    if source is None:
        raise KeyError(f"no source collection for table {spec.table_name!r}")
    versions = read_table(spark, folder, source)
    if changed is not None:
        versions = candidate_versions(versions, cutoff, changed, spec.key_column)
    return collection_at(versions, cutoff, spec.key_column, spec_fields(spec))


def _docs_since_mark(spark: SparkSession, folder: str, store: KeyedStore, now) -> DataFrame:
    """The documents that the next increment of `store` can need: all for a table without a mark."""
    mark = store.resume_mark() if store.exists() else None
    changed = None if mark is None else F.col(store.spec.increment_by) >= F.lit(instant(mark))
    return _source_docs(spark, folder, store.spec, now, changed)


def adopted_contacts(
    spark: SparkSession, folder: str, label: str, as_found: bool = False, table: str | None = None
) -> KeyedStore:
    """A contact store holding the given change table and run log (finished commits only,
    unless `as_found`). A store that `table` already holds is continued as it is."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    store = _store(spark, spec, label, table)
    if table and store.exists():
        return store
    history, log = history_tables(spark, folder)
    runs.adopt(store, history, log, as_found)
    return store


# ---- full syncs --------------------------------------------------------------------------


def sync_full(
    spark: SparkSession,
    folder: str,
    spec_name: str = CONTACT_SPEC,
    cutoff: str = DEFAULT_CUTOFF,
    commit: str = DEFAULT_COMMIT,
    table: str | None = None,
) -> DataFrame:
    """Replace the keyed table of spec `spec_name` with every current document of its
    collection, normalized under the spec and stamped with one commit."""
    spec = spec_named(spark, folder, spec_name)
    store = _store(spark, spec, f"sync-full-{spec_name}", table)
    runs.sync_full(store, _source_docs(spark, folder, spec, cutoff), cutoff, commit)
    return store.current()


def sync_full_contacts(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Replace the keyed contact table with every current contact document, by month."""
    return sync_full(spark, folder, CONTACT_SPEC, cutoff, commit)


def sync_full_apps(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Replace the unpartitioned keyed app table with every current app document."""
    return sync_full(spark, folder, APP_SPEC, cutoff, commit)


def sync_full_apps_zoned(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Full sync of the app collection under the zoned spec (Shanghai text and months)."""
    return sync_full(spark, folder, APP_SPEC_ZONED, cutoff, commit)


# ---- increments and backfills ------------------------------------------------------------


def sync_incremental_contacts(
    spark: SparkSession, folder: str, now: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT, table: str | None = None
) -> DataFrame:
    """Resume from the stored mark and upsert every contact changed since, up to `now`."""
    store = adopted_contacts(spark, folder, "sync-incremental-contacts", table=table)
    runs.sync_incremental(store, _docs_since_mark(spark, folder, store, now), now, commit)
    return store.current()


def sync_incremental_apps(
    spark: SparkSession,
    folder: str,
    first_cutoff: str = "2024-04-01 00:00:00",
    now: str = DEFAULT_CUTOFF,
    commit: str = DEFAULT_COMMIT,
    spec_name: str = APP_SPEC,
) -> DataFrame:
    """Full-load the app table at `first_cutoff`, then upsert changes up to `now`."""
    spec = spec_named(spark, folder, spec_name)
    store = _store(spark, spec, "sync-incremental-apps")
    runs.sync_full(store, _source_docs(spark, folder, spec, first_cutoff), first_cutoff, commit_id_of(instant(first_cutoff)))
    runs.sync_incremental(store, _docs_since_mark(spark, folder, store, now), now, commit)
    return store.current()


def sync_incremental_apps_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the app table that keeps months and time text in its own zone."""
    return sync_incremental_apps(spark, folder, spec_name=APP_SPEC_ZONED)


def sync_new_fields_contacts(
    spark: SparkSession,
    folder: str,
    fields: tuple[str, ...] = ("device", "tags"),
    now: str = DEFAULT_CUTOFF,
    commit: str = DEFAULT_COMMIT,
) -> DataFrame:
    """An increment from which on the table also keeps the given fields; rows not written
    again hold null there."""
    store = adopted_contacts(spark, folder, "sync-new-fields")
    store.spec = replace(store.spec, table_columns=(*store.spec.table_columns, *fields))
    runs.sync_incremental(store, _docs_since_mark(spark, folder, store, now), now, commit)
    table = store.current()
    return table.select(*[c for c in table.columns if c not in fields], *fields)


def sync_incremental(
    spark: SparkSession, folder: str, now: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Continue the given contact change history: resume from its mark and upsert every
    contact changed since, up to `now` (the same run as `sync_incremental_contacts`)."""
    return sync_incremental_contacts(spark, folder, now, commit)


def sync_day(
    spark: SparkSession, folder: str, day: str = "20240315", now: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Backfill one named day into the given contact table (the same run as
    `sync_day_contacts`)."""
    return sync_day_contacts(spark, folder, day, now, commit)


def sync_empty_increment(
    spark: SparkSession, folder: str, now: str = "2024-01-01 00:00:00", commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """An increment whose range selects nothing: table, history and mark stay as they were."""
    store = adopted_contacts(spark, folder, "sync-empty-increment")
    runs.sync_incremental(store, _docs_since_mark(spark, folder, store, now), now, commit)
    return store.current()


def sync_day_contacts(
    spark: SparkSession, folder: str, day: str = "20240315", now: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """Backfill one day's contact changes into the keyed table, leaving the mark alone."""
    store = adopted_contacts(spark, folder, "sync-day-contacts")
    changed = in_day(store.spec.increment_by, parse_day_arg(day), store.spec.zone)
    docs = _source_docs(spark, folder, store.spec, now, changed)
    runs.sync_day(store, docs, day, commit)
    return store.current()


def skip_empty_batch(
    spark: SparkSession, folder: str, day: str = "20230101", now: str = DEFAULT_CUTOFF, commit: str = DEFAULT_COMMIT
) -> DataFrame:
    """A day backfill whose day selects no document: nothing is normalized or written, no
    run record is added, and the keyed contact table comes back as it was."""
    store = adopted_contacts(spark, folder, "skip-empty-batch")
    changed = in_day(store.spec.increment_by, parse_day_arg(day), store.spec.zone)
    docs = _source_docs(spark, folder, store.spec, now, changed)
    result = runs.sync_day(store, docs, day, commit)
    if not result.skipped:
        raise RuntimeError(f"day {day} selected {result.rows_written} documents; expected none")
    return store.current()


def backfill_day_range(
    spark: SparkSession,
    folder: str,
    first_day: str = "20240301",
    days: int = 10,
    now: str = DEFAULT_CUTOFF,
    first_commit: str = "20240701000001",
    table: str | None = None,
) -> DataFrame:
    """Backfill consecutive days, one commit per day in day order.

    All days read the same source state, so the documents of the whole span are computed
    once and checkpointed to the shared checkpoint folder; each day filters that copy. A
    day whose commit already finished is skipped, so a rerun resumes where a stop left off.
    """
    store = adopted_contacts(spark, folder, "backfill-day-range", table=table)
    spec = store.spec
    start = datetime.strptime(first_day, "%Y%m%d").replace(tzinfo=timezone.utc)
    first, changed_at = F.lit(start.date()), F.col(spec.increment_by)
    changed = (changed_at >= day_begin(first, spec.zone)) & (changed_at < day_begin(F.date_add(first, days), spec.zone))
    span = _source_docs(spark, folder, spec, now, changed).where(changed).checkpoint(eager=True)
    backfill_days(store, span, start, days, first_commit)
    return store.current()


def backfill_days(store: KeyedStore, docs: DataFrame, start: datetime, days: int, first_commit: str) -> list:
    """One commit per day, after the last one that finished: days are taken in order, and one
    before it without a commit had no documents."""
    runs_done = store.all_runs().where((F.col("event") == "finish") & (F.col("table_name") == store.spec.table_name))
    finished = set(collect_values(runs_done, "commit_time"))
    commits = [f"{int(first_commit) + i:014d}" for i in range(days)]
    begin = max((i + 1 for i, commit in enumerate(commits) if commit in finished), default=0)
    results = []
    for i in range(begin, days):
        day = (start + timedelta(days=i)).strftime("%Y%m%d")
        results.append(runs.sync_day(store, docs, day, commits[i]))
    return results


def sync_run_series_contacts(
    spark: SparkSession,
    folder: str,
    first_cutoff: str = "2024-05-01 00:00:00",
    runs_count: int = 10,
    every_days: int = 3,
    keep_commits: int = 3,
) -> DataFrame:
    """One full sync then increments every few days, with retention after each run."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    store = _store(spark, spec, "sync-run-series")
    first = instant(first_cutoff)
    for i in range(runs_count):
        cutoff = first + timedelta(days=every_days * i)
        commit = commit_id_of(cutoff)
        docs = _docs_since_mark(spark, folder, store, cutoff)
        if i == 0:
            runs.sync_full(store, docs, cutoff, commit)
        else:
            runs.sync_incremental(store, docs, cutoff, commit)
        runs.expire_history(store, keep_commits)
        runs.trim_runs(store)
    return store.current()


def recover_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """Discard the unfinished commit and rebuild the keyed contact table from finished ones."""
    store = adopted_contacts(spark, folder, "recover", as_found=True)
    runs.recover(store)
    return store.current()


def repair_contacts(
    spark: SparkSession, folder: str, first_cutoff: str = "2024-04-01 00:00:00", now: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the contact table at `first_cutoff`, then repair what has drifted from the source
    by `now` in one commit. Unlike an increment this also finds late, backdated and deleted
    documents."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    store = _store(spark, spec, "repair-contacts")
    runs.sync_full(store, _source_docs(spark, folder, spec, first_cutoff), first_cutoff, commit_id_of(instant(first_cutoff)))
    runs.repair(store, _source_docs(spark, folder, spec, now), now, commit_id_of(instant(now)))
    return store.current()


def erase_owner_contacts(spark: SparkSession, folder: str, owner: int = 1) -> DataFrame:
    """Erase every contact that ever belonged to `owner` from the contact table and its whole
    history; returns the change table that is left."""
    store = _store(spark, spec_named(spark, folder, CONTACT_SPEC), "erase-owner")
    runs.adopt(store, *history_tables(spark, folder), unfinished=True)
    runs.erase_keys(store, store.changes().where(F.col("userId") == owner))
    return store.changes()


def undo_commit(spark: SparkSession, folder: str, undone: str = "20240409000000", commit: str = "20240501000000") -> DataFrame:
    """The contact table after taking back one commit, and keeping what later ones wrote."""
    store = adopted_contacts(spark, folder, "undo-commit")
    runs.undo(store, undone, commit)
    return store.current()


def move_contacts_to_zone(spark: SparkSession, folder: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """The contact table with its whole history moved to another zone; returns the change table.
    Time texts that cannot be read are listed in `unreadable` beside the moved store."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    store = _store(spark, spec, "before-move")
    runs.adopt(store, *history_tables(spark, folder), unfinished=True)
    base = new_workspace(spark, f"contacts-{zone.replace('/', '-')}")
    unreadable_times(store.changes(), spec, ["_commit_time", "_record_key"]).write.parquet(f"{base}/unreadable")
    return runs.move_to_zone(store, base, zone).changes()


# ---- dispatch ----------------------------------------------------------------------------


def run_spec(spark: SparkSession, folder: str, spec: TableSpec, mode: str, now, commit: str, store: KeyedStore):
    """Run one spec in one mode: '0' full sync, '1' incremental sync, '2' latest commit."""
    if mode == "0":
        return runs.sync_full(store, _source_docs(spark, folder, spec, now), now, commit)
    if mode == "1":
        return runs.sync_incremental(store, _docs_since_mark(spark, folder, store, now), now, commit)
    if mode == "2":
        return store.last_finished()
    raise ValueError(f"unknown mode {mode!r}; expected '0', '1' or '2'")


def sync_entry_point(
    spark: SparkSession,
    folder: str,
    mode: str = "0",
    spec_names: tuple[str, ...] | None = None,
    now: str = DEFAULT_CUTOFF,
    commit: str = DEFAULT_COMMIT,
    tables: str | None = None,
) -> DataFrame:
    """Dispatch a run for every spec of the specs table (or the named ones) and report, per
    spec, the commit, rows written and recorded mark, read back from each run log. In mode
    '2' this is the latest commit. Each spec's table lies in its own folder of `tables`."""
    if mode not in ("0", "1", "2"):
        raise ValueError(f"unknown mode {mode!r}; expected '0', '1' or '2'")
    specs = load_specs(read_table(spark, folder, "sync_specs"))
    names = list(spec_names) if spec_names else sorted(specs)
    unknown = [n for n in names if n not in specs]
    if unknown:
        raise KeyError(f"unknown replication specs: {unknown}")
    reports = []
    for name in names:
        spec = specs[name]
        store = _store(spark, spec, f"entry-{name}", tables and f"{tables.rstrip('/')}/{name}")
        latest = run_spec(spark, folder, spec, mode, now, commit, store) if mode == "2" else None
        if mode != "2":
            run_spec(spark, folder, spec, mode, now, commit, store)
        fin = store.all_runs().where((F.col("event") == "finish") & (F.col("commit_time") == (latest or commit)))
        reports.append(
            fin.select(
                F.lit(name).alias("spec_name"),
                "commit_time",
                F.col("n_rows").alias("rows_written"),
                "mark",
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


NIGHTS = (("0", "2024-05-01 00:00:00"), ("1", "2024-06-01 00:00:00"), ("1", "2024-07-01 00:00:00"), ("2", "2024-07-01 00:00:00"))


def run_nightly_syncs(
    spark: SparkSession, folder: str, nights: tuple[tuple[str, str], ...] = NIGHTS, tables: str | None = None
) -> DataFrame:
    """Replicate every spec once per night, each a (mode, cutoff), into tables that persist:
    every run knows only the location and continues what the last one left there. Reports per
    spec and run what was written, and the table's commit, size and mark afterwards."""
    at = (tables or new_workspace(spark, "nightly")).rstrip("/")
    specs = load_specs(read_table(spark, folder, "sync_specs"))
    reports = []
    for run, (mode, cutoff) in enumerate(nights, 1):
        for name in sorted(specs):
            store = _store(spark, specs[name], name, f"{at}/{name}")
            result = run_spec(spark, folder, specs[name], mode, cutoff, commit_id_of(instant(cutoff)), store)
            written = 0 if mode == "2" else result.rows_written
            total = store.current().count() if store.has_current() else 0
            reports.append((name, run, mode, store.last_finished(), written, total, store.resume_mark()))
    columns = "spec_name string, run int, mode string, commit_time string, rows_written long, rows_total long, mark timestamp"
    return spark.createDataFrame(reports, columns)


# ---- plain table writes ------------------------------------------------------------------


def write_overwrite(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Replace a table that holds an older app snapshot with the one at `cutoff`, read it back."""
    spec = spec_named(spark, folder, APP_SPEC)
    path = new_workspace(spark, "write-overwrite")
    name = f"app_summary_{path.rsplit('-', 1)[-1]}"
    for at in ("2024-04-01 00:00:00", cutoff):
        table = replace_table(spark, normalize_documents(_source_docs(spark, folder, spec, at), spec), name, path)
    return table


def write_overwrite_partitioned(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Write the stored contact snapshot by month over an older one and read it back."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    path = new_workspace(spark, "write-overwrite-partitioned") + "/user_contact"
    older = normalize_documents(_source_docs(spark, folder, spec, "2024-02-01 00:00:00"), spec)
    write_replacing_partitioned(spark, older, path)
    snapshot = normalize_documents(_source_docs(spark, folder, spec, cutoff), spec)
    return write_replacing_partitioned(spark, snapshot, path)


def register_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current contact table by month, register it by name, count rows per month."""
    store = adopted_contacts(spark, folder, "register-catalog")
    name = store.register()
    return spark.table(name).groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))


# ---- retention ---------------------------------------------------------------------------


def expire_history(spark: SparkSession, folder: str, keep_commits: int = 3) -> DataFrame:
    """Drop contact versions not needed to read the newest finished commits; return the rest."""
    store = adopted_contacts(spark, folder, "expire-history")
    runs.expire_history(store, keep_commits)
    return store.changes()


def trim_commit_log(spark: SparkSession, folder: str, keep: int = 5, above: int = 8) -> DataFrame:
    """Rewrite the run log keeping each table's newest commits once it has too many."""
    log = read_table(spark, folder, "commit_log")
    path = new_workspace(spark, "trim-commit-log") + "/commit_log"
    runs.trim_log(log, keep, above).write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)

