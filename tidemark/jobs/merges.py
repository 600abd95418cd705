"""Ready-made keyed merges, change classification and audits of the contact and app tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import (
    APP_SPEC,
    CONTACT_SPEC,
    DEFAULT_COMMIT,
    DEFAULT_CUTOFF,
    app_versions,
    contact_versions,
    history_tables,
    spec_named,
)
from tidemark.jobs.documents import spec_fields
from tidemark.jobs.syncs import adopted_contacts, sync_run_series_contacts
from tidemark.operators import merge as mg
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.normalize import normalize_documents, stamp_lineage
from tidemark.plans import sync as runs
from tidemark.sources import history as hist
from tidemark.sources.collection import collection_at
from tidemark.spec import collected_instant, instant

RECENT_SINCE = "2024-06-01 00:00:00"


def recent_batch(versions: DataFrame, since: str, until: str | None = None, since_inclusive: bool = True) -> DataFrame:
    """Raw versions captured since `since` (and up to `until`), hard deletes left out, one per
    key: greatest change time (null last), then latest capture."""
    lo = F.lit(instant(since))
    cond = (F.col("captured_at") >= lo) if since_inclusive else (F.col("captured_at") > lo)
    if until is not None:
        cond = cond & (F.col("captured_at") <= F.lit(instant(until)))
    rows = versions.where(cond & (F.col("op") != F.lit("d")))
    return dedup_latest(rows, "updateTime", "captured_at")


def _contact_batch(spark: SparkSession, folder: str, commit: str) -> DataFrame:
    spec = spec_named(spark, folder, CONTACT_SPEC)
    docs = recent_batch(contact_versions(spark, folder), RECENT_SINCE)
    return stamp_lineage(normalize_documents(docs, spec), commit, spec)


def _current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    history, log = history_tables(spark, folder)
    return hist.current_table(history, log, CONTACT_SPEC)


def classify_changes(spark: SparkSession, folder: str, commit: str = DEFAULT_COMMIT) -> DataFrame:
    """Label each incoming contact key insert, in-place update or move between months."""
    return mg.classify_changes(_contact_batch(spark, folder, commit), _current_contacts(spark, folder))


def upsert_move_partition(spark: SparkSession, folder: str, commit: str = DEFAULT_COMMIT) -> DataFrame:
    """Upsert the recent contact batch into the monthly table, moving keys between months and
    removing partitions left empty; returns the table read back."""
    store = adopted_contacts(spark, folder, "upsert-move-partition")
    docs = recent_batch(contact_versions(spark, folder), RECENT_SINCE)
    runs.merge_commit(store, docs, commit, "upsert", instant(RECENT_SINCE), instant(DEFAULT_CUTOFF))
    return store.current()


def upsert_newer_wins(spark: SparkSession, folder: str, commit: str = DEFAULT_COMMIT) -> DataFrame:
    """Upsert the recent contact batch but keep stored rows with a later change time."""
    target = _current_contacts(spark, folder)
    return mg.upsert_newer_wins(target, _contact_batch(spark, folder, commit))


def upsert_by_key(
    spark: SparkSession, folder: str, first_cutoff: str = "2024-04-01 00:00:00", now: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge the deduplicated app batch captured after `first_cutoff` into the app table as it
    stood at `first_cutoff`: new keys inserted, matching keys replaced whole."""
    spec = spec_named(spark, folder, APP_SPEC)
    versions = app_versions(spark, folder)
    target = normalize_documents(collection_at(versions, first_cutoff), spec)
    batch = normalize_documents(recent_batch(versions, first_cutoff, now, since_inclusive=False), spec)
    return mg.upsert_by_key(target, batch)


def probable_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Which recently captured contact keys are already stored."""
    probes = (
        contact_versions(spark, folder)
        .where(F.col("captured_at") >= F.lit(instant(RECENT_SINCE)))
        .select(F.col("_id").getField("oid").alias("_id"))
    )
    return mg.known_keys(probes, "_id", _current_contacts(spark, folder), "_record_key")


def missed_by_increment(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Documents changed after the last finished sync whose change time is null or below the
    mark, so no increment will pick them up; flags whether each key is already stored."""
    history, log = history_tables(spark, folder)
    mark = hist.high_water_mark(history, log, CONTACT_SPEC)
    last_end = (
        log.where((F.col("table_name") == CONTACT_SPEC) & (F.col("event") == "finish"))
        .orderBy(F.col("commit_time").desc())
        .limit(1)
        .select(F.col("range_end").alias("_end"), F.col("commit_time").alias("_c"))
    )
    bounds = mark.join(last_end, mark["commit_time"] == last_end["_c"], "inner").select("mark", "_end").first()
    versions = contact_versions(spark, folder)
    if bounds is None:
        return versions.select(
            F.col("_id").getField("oid").alias("_id"), "updateTime", "captured_at", F.lit(False).alias("in_table")
        ).limit(0)
    m, end = collected_instant(bounds["mark"]), collected_instant(bounds["_end"])
    below = F.col("updateTime").isNull()
    if m is not None:
        below = below | (F.col("updateTime") < F.lit(m))
    # A document captured late has its newest version there, so earlier ones need no comparison.
    late = collection_at(versions.where(F.col("captured_at") > F.lit(end)), cutoff, columns=()).where(below)
    stored = hist.current_table(history, log, CONTACT_SPEC).select(F.col("_record_key").alias("_k"), F.lit(True).alias("_in"))
    out = late.select(F.col("_id").getField("oid").alias("_id"), "updateTime", "captured_at")
    joined = out.join(stored, out["_id"] == stored["_k"], "left")
    return joined.select("_id", "updateTime", "captured_at", F.coalesce(F.col("_in"), F.lit(False)).alias("in_table"))


def reconcile_with_source(spark: SparkSession, folder: str, as_of: str = "2024-05-28 00:00:00") -> DataFrame:
    """Keys where the table left by the run series and the source collection disagree."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    table = sync_run_series_contacts(spark, folder)
    source = normalize_documents(collection_at(contact_versions(spark, folder), as_of, columns=spec_fields(spec)), spec)
    return mg.reconcile(table, source, spec.key_column)

