"""Ready-made jobs over the captured document collections: scans, normalization, time text.

Each takes the collection as it stood at a cutoff (see `tidemark.sources.collection`) and
returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefmt as tf
from tidemark.jobs.common import (
    CONTACT_SPEC,
    DEFAULT_COMMIT,
    DEFAULT_CUTOFF,
    app_versions,
    contact_versions,
    read_table,
    spec_named,
)
from tidemark.operators import normalize as nz
from tidemark.operators import dedup as dd
from tidemark.operators import validate as vd
from tidemark.operators.timeline import document_states
from tidemark.plans.increments import changed_documents
from tidemark.plans.store import new_workspace
from tidemark.sources import collection as coll
from tidemark.spec import TableSpec, parse_day_arg


def spec_fields(spec: TableSpec) -> tuple[str, ...] | None:
    """Source fields a job in stored form of `spec` reads: its listed columns plus the
    partition and increment columns, or every field when the spec lists none."""
    if not spec.table_columns:
        return None
    return tuple(dict.fromkeys((*spec.table_columns, spec.partition_by, spec.increment_by)))

CONTACT_FIELDS = (
    "_id", "createTime", "updateTime", "reportTime", "deleted", "mobile", "name", "userId",
    "_class", "device", "tags",
)
APP_FIELDS = ("_id", "appName", "createTime", "updateTime", "type", "source", "appPackageName", "_class")


def contacts_at(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, columns=None) -> DataFrame:
    """Contact documents at `cutoff`, cut to `columns` (all fields when None)."""
    return coll.collection_at(contact_versions(spark, folder), cutoff, columns=columns)


def contacts_changed(spark: SparkSession, folder: str, changed: Column, cutoff: str, columns=None) -> DataFrame:
    """Contact documents at `cutoff` that meet the condition `changed` on their change time."""
    return changed_documents(contact_versions(spark, folder), cutoff, changed, columns=columns)


def apps_at(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return coll.collection_at(app_versions(spark, folder), cutoff)


def oid_text():
    return F.col("_id").getField("oid").alias("_id")


# ---- scans -------------------------------------------------------------------------------


def scan_collection(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every app document and every field at the cutoff, hard-deleted ones absent."""
    return coll.scan_collection(app_versions(spark, folder), cutoff)


def scan_projected(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Contact documents projected to the contact spec's columns, key always kept."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    columns = spec.table_columns or None
    return coll.scan_projected(contacts_at(spark, folder, cutoff, columns), spec.table_columns)


def scan_increment_range(
    spark: SparkSession,
    folder: str,
    begin: str = "2024-05-01 00:00:00.000",
    end: str = "2024-05-31 23:59:59.999",
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Contact documents whose change time lies in the closed range `[begin, end]`."""
    changed = coll.in_closed_range("updateTime", begin, end)
    return contacts_changed(spark, folder, changed, cutoff).select(*CONTACT_FIELDS)


def scan_increment_projected(
    spark: SparkSession,
    folder: str,
    begin: str = "2024-05-01 00:00:00.000",
    end: str = "2024-05-31 23:59:59.999",
    columns: tuple[str, ...] = ("name", "userId"),
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Range-filtered contact documents, then projected to the key and `columns`."""
    changed = coll.in_closed_range("updateTime", begin, end)
    return coll.scan_projected(contacts_changed(spark, folder, changed, cutoff, columns), columns)


def scan_day(
    spark: SparkSession, folder: str, day: str = "20240315", zone: str = "UTC", cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Contact documents changed during one calendar day (half-open bounds)."""
    d = parse_day_arg(day)
    return contacts_changed(spark, folder, coll.in_day("updateTime", d, zone), cutoff).select(*CONTACT_FIELDS)


def scan_day_slice(
    spark: SparkSession,
    folder: str,
    day: str = "20240315",
    start: str = "09:11:31.000",
    end: str = "10:11:31.999",
    zone: str = "UTC",
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Contact documents changed within an inclusive time-of-day slice of one day."""
    d = parse_day_arg(day)
    return contacts_changed(spark, folder, coll.in_day_slice("updateTime", d, start, end, zone), cutoff).select(*CONTACT_FIELDS)


def scan_previous_day(
    spark: SparkSession, folder: str, run_date: str = "2024-03-01", zone: str = "UTC", cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Contact documents changed on the calendar day before `run_date`."""
    prev = date.fromisoformat(run_date) - timedelta(days=1)
    return contacts_changed(spark, folder, coll.in_day("updateTime", prev, zone), cutoff).select(*CONTACT_FIELDS)


def count_increment(
    spark: SparkSession, folder: str, day: str = "20240315", zone: str = "UTC", cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Number of contact documents changed on one day, each document once."""
    d = parse_day_arg(day)
    docs = contacts_changed(spark, folder, coll.in_day("updateTime", d, zone), cutoff, ())
    n = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return n.select(F.lit(day).alias("day"), "n_docs")


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact key in the raw versions: the version with the greatest change time."""
    return dd.dedup_latest(contact_versions(spark, folder), "updateTime", "captured_at")


def validate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw contact versions that break a key, time or replay rule. The report is
    written to a quarantine table under a fresh workspace folder and returned from there."""
    report = vd.validate_versions(contact_versions(spark, folder))
    path = new_workspace(spark, "validate-versions") + "/quarantine"
    report.write.parquet(path)
    return spark.read.parquet(path)


def clean_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The clean batch of the raw contact versions: one copy of each row without key or
    change-time faults, ready for a sync."""
    return vd.clean_batch(contact_versions(spark, folder))


# ---- normalization -----------------------------------------------------------------------


def drop_class_column(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """App documents at the cutoff without their class tag."""
    return nz.drop_class_column(coll.scan_collection(app_versions(spark, folder), cutoff))


def flatten_object_id(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """App documents at the cutoff with the object-id key replaced by its hex text."""
    return nz.flatten_object_id(coll.scan_collection(app_versions(spark, folder), cutoff))


def derive_month_partition(
    spark: SparkSession, folder: str, zone: str = "Asia/Shanghai", cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Month key of each contact's creation time, in UTC and in a named zone."""
    docs = contacts_at(spark, folder, cutoff, ("createTime",))
    return docs.select(
        oid_text(),
        "createTime",
        tf.month_key("createTime", "UTC").alias("dt"),
        tf.month_key("createTime", zone).alias("dt_shanghai"),
    )


def format_time_columns(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Contact documents with the spec's time columns rewritten as millisecond text."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    docs = coll.scan_collection(contact_versions(spark, folder), cutoff)
    return nz.format_time_columns(docs, spec.time_columns, spec.zone)


def normalize_documents(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Contact documents in stored form without projection: all fields, dt added."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    return nz.normalize_documents(contacts_at(spark, folder, cutoff), spec, project=False)


def normalize_with_cast(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """App documents through the legacy normalization (cast creation time, always add dt)."""
    return nz.normalize_with_cast(coll.scan_collection(app_versions(spark, folder), cutoff))


def stamp_lineage(
    spark: SparkSession, folder: str, commit: str = DEFAULT_COMMIT, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Stored contact rows prefixed with commit time, record key and partition path."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    docs = contacts_at(spark, folder, cutoff, spec_fields(spec))
    return nz.stamp_lineage(nz.normalize_documents(docs, spec), commit, spec)


def extract_normalized(
    spark: SparkSession,
    folder: str,
    begin: str = "2024-05-01 00:00:00.000",
    end: str = "2024-05-07 23:59:59.999",
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Dry run: contacts changed in `[begin, end]`, normalized under the spec, not written."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    changed = coll.in_closed_range(spec.increment_by, begin, end)
    docs = contacts_changed(spark, folder, changed, cutoff, spec_fields(spec))
    return nz.normalize_documents(docs, spec)


# ---- time text ---------------------------------------------------------------------------


def format_timestamps(
    spark: SparkSession,
    folder: str,
    pattern: str = "yyyy/MM/dd HH:mm:ss",
    zone: str = "UTC",
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Contact creation and change times rendered with a caller-given pattern."""
    docs = contacts_at(spark, folder, cutoff, ("createTime", "updateTime"))
    return docs.select(
        oid_text(),
        tf.format_with_pattern("createTime", pattern, zone).alias("createTime"),
        tf.format_with_pattern("updateTime", pattern, zone).alias("updateTime"),
    )


def format_iso_utc(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Contact times as ISO UTC text with an explicit `+0000`."""
    docs = contacts_at(spark, folder, cutoff, ("createTime", "updateTime"))
    return docs.select(
        oid_text(),
        tf.iso_text("createTime", "UTC").alias("createTime"),
        tf.iso_text("updateTime", "UTC").alias("updateTime"),
    )


def format_iso_zoned(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Contact change times as Kolkata and Shanghai wall-clock ISO text with true offsets."""
    docs = contacts_at(spark, folder, cutoff, ("updateTime",))
    return docs.select(
        oid_text(),
        tf.iso_text("updateTime", "Asia/Kolkata").alias("kolkata"),
        tf.iso_text("updateTime", "Asia/Shanghai").alias("shanghai"),
    )


def day_bounds_local(spark: SparkSession, folder: str, zone: str = "UTC", cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """First and last millisecond of each local day on which contacts changed."""
    days = (
        contacts_at(spark, folder, cutoff, ())
        .select(tf.local_date("updateTime", zone).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select("day", tf.day_begin("day", zone).alias("day_begin"), tf.day_end("day", zone).alias("day_end"))


def day_bounds_utc(
    spark: SparkSession, folder: str, zone: str = "Asia/Shanghai", cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Bounds of each local business day in `zone`, rendered as UTC ISO text."""
    days = (
        contacts_at(spark, folder, cutoff, ())
        .select(tf.local_date("updateTime", zone).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select(
        F.format_string("%04d%02d%02d", F.year("day"), F.month("day"), F.dayofmonth("day")).alias("day_key"),
        tf.iso_text(tf.day_begin("day", zone), "UTC").alias("begin_utc"),
        tf.iso_text(tf.day_end("day", zone), "UTC").alias("end_utc"),
    )


def split_day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Year text and month and day numbers of each distinct commit day key."""
    keys = read_table(spark, folder, "commit_log").select(F.substring("commit_time", 1, 8).alias("day_key")).distinct()
    parts = tf.split_day_key("day_key")
    return keys.select("day_key", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"))


def parse_timestamps(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Stored time text of the contact change table read back as instants."""
    hist = read_table(spark, folder, "contact_history")
    return hist.select(
        "_commit_time",
        "_record_key",
        *[tf.parse_stored_text(c, zone).alias(c) for c in ("createTime", "updateTime", "reportTime")],
    )


# ---- states over time --------------------------------------------------------------------


def build_contact_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every contact with the time span in which it held, for questions about
    any past instant."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    versions = contact_versions(spark, folder).select(*dict.fromkeys(["_id", *spec_fields(spec), "op", "captured_at"]))
    return document_states(versions, spec)
