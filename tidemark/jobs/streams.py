"""Ready-made streaming replication: the contact change capture applied continuously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import CONTACT_SPEC, spec_named
from tidemark.plans.store import KeyedStore, new_workspace, path_exists
from tidemark.spec import instant
from tidemark.streaming.upsert import DEFAULT_BUCKETS, start_stream_upsert, versions_stream

STORED_CONTACT_COLUMNS = (
    "_commit_time string, _record_key string, _partition_path string, _id string, createTime string, "
    "deleted boolean, mobile string, name string, updateTime string, userId bigint, reportTime string, dt string"
)


def stream_upsert_into(
    spark: SparkSession, source_path: str, store: KeyedStore, checkpoint: str,
    files_per_batch: int | None = None, buckets: int = DEFAULT_BUCKETS, captured: Column | None = None,
) -> DataFrame:
    """Stream every captured version under `source_path` (those that meet the condition
    `captured`, if given) into `store` until none is left, resuming from `checkpoint`, and
    return the keyed table."""
    schema = spark.read.parquet(source_path).schema
    source = versions_stream(spark, source_path, schema, files_per_batch)
    source = source if captured is None else source.where(captured)
    last = None if path_exists(spark, checkpoint) else store.last_finished()
    query = start_stream_upsert(source, store, checkpoint, buckets, first_commit=int(last) + 1 if last else 0)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not store.has_current():
        return spark.createDataFrame([], STORED_CONTACT_COLUMNS)
    return store.current()


def stream_upsert_contacts(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the contact capture as a stream to a keyed monthly table that starts empty; the
    stream's progress is checkpointed next to the table, so a rerun resumes."""
    spec = spec_named(spark, folder, CONTACT_SPEC)
    base = new_workspace(spark, "stream-upsert-contacts")
    store = KeyedStore(spark, base, spec)
    source = f"{folder.rstrip('/')}/contact_versions.parquet"
    return stream_upsert_into(spark, source, store, f"{base}/_stream_checkpoint", files_per_batch)


def stream_change_reads(spark: SparkSession, folder: str, since: str = "2024-06-01 00:00:00") -> DataFrame:
    """What a downstream copy of the streamed contact table must apply to follow it: the table
    is streamed up to the versions captured before `since`, then further, and every key changed
    by the second part is returned as it was left, hard deletes included."""
    base = new_workspace(spark, "stream-change-reads")
    store = KeyedStore(spark, base, spec_named(spark, folder, CONTACT_SPEC))
    source = f"{folder.rstrip('/')}/contact_versions.parquet"
    earlier = F.col("captured_at") < F.lit(instant(since))
    stream_upsert_into(spark, source, store, f"{base}/_stream_checkpoint_earlier", captured=earlier)
    last = store.last_finished()
    stream_upsert_into(spark, source, store, f"{base}/_stream_checkpoint_later", captured=~earlier)
    return store.changes_after(last)
