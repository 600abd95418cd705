"""Ready-made bulk mutation jobs against the app collection.

The collection is the app documents as they stood at a cutoff, keyed by the object id's hex
text; the requests are the rows of the `app_requests` table. Each job returns the collection
after the call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import (
    CONTACT_SPEC,
    DEFAULT_CUTOFF,
    app_versions,
    history_tables,
    read_table,
    spec_named,
)
from tidemark.operators import mutations as mu
from tidemark.operators.conditions import Request, apply_requests
from tidemark.operators.delivery import DEFAULT_BATCH_SIZE, ParquetFolderStore, deliver_batched, deliver_documents
from tidemark.operators.replay import apply_request_log as replay_log
from tidemark.operators.stored_times import as_documents, unreadable_times
from tidemark.plans.store import new_workspace
from tidemark.operators.normalize import flatten_object_id
from tidemark.sources.collection import scan_collection
from tidemark.sources.history import current_table

APP_COLUMNS = ("_id", *mu.MUTABLE_FIELDS, "_class")


def app_collection(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """App documents at `cutoff`, key as hex text, in a fixed column order."""
    return flatten_object_id(scan_collection(app_versions(spark, folder), cutoff)).select(*APP_COLUMNS)


def app_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_requests")


def bulk_insert(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection plus every insert request whose key is new and not repeated. The
    rejected requests, with `seq` and reason, are written to a report table under a fresh
    workspace folder."""
    target = app_collection(spark, folder, cutoff)
    accepted, rejected = mu.insert_checked(target, app_requests(spark, folder))
    rejected.write.parquet(new_workspace(spark, "bulk-insert") + "/rejected")
    return target.unionByName(accepted)


def rejected_inserts(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Insert requests that add nothing, with `seq`, `doc_id` and the reason."""
    _, rejected = mu.insert_checked(app_collection(spark, folder, cutoff), app_requests(spark, folder))
    return rejected


def bulk_update_one(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection after the update-one requests, each on at most one document."""
    return mu.bulk_update_one(app_collection(spark, folder, cutoff), app_requests(spark, folder))


def bulk_replace_one(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection after the replace-one requests, upserts included."""
    return mu.bulk_replace_one(app_collection(spark, folder, cutoff), app_requests(spark, folder))


def bulk_delete_one(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection after the delete-one requests."""
    return mu.bulk_delete_one(app_collection(spark, folder, cutoff), app_requests(spark, folder))


def bulk_delete_many(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection without every document of a package named by a delete-many request."""
    return mu.bulk_delete_many(app_collection(spark, folder, cutoff), app_requests(spark, folder))


def bulk_write_batched(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Deliver every app request once to a Parquet folder store in batches of at most
    `batch_size` per partition, and return the receipts, one per batch.

    The receipts are written once under a fresh workspace folder and read back, so looking
    at the result again does not deliver again.
    """
    base = new_workspace(spark, "bulk-write-batched")
    receipts = deliver_batched(app_requests(spark, folder), ParquetFolderStore(f"{base}/delivered"), batch_size)
    receipts.write.parquet(f"{base}/receipts")
    return spark.read.parquet(f"{base}/receipts")


def apply_request_log(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The app collection after replaying every request in sequence order, each against the
    collection left by the previous one."""
    return replay_log(app_collection(spark, folder, cutoff), app_requests(spark, folder))


# Clean-up of the app collection by conditions, in this order.
CLEANUP_REQUESTS = (
    Request("delete_many", "type = 3 AND updateTime < TIMESTAMP '2024-03-01 00:00:00Z'"),
    Request("delete_many", "source IS NULL OR source NOT IN ('0', '1', '2')"),
    Request("update_one", "type IN (1, 2) AND createTime >= TIMESTAMP '2024-01-01 00:00:00Z'", {"source": "9", "appName": None}),
    Request("replace_one", "updateTime IS NULL OR appName IS NULL", {"type": 0, "source": "0"}),
    Request("delete_one", "startswith(appPackageName, 'com.') AND type IS DISTINCT FROM 0"),
)


def bulk_write_by_condition(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, requests: Iterable[Request] = CLEANUP_REQUESTS
) -> DataFrame:
    """The app collection after requests that pick their documents by conditions on any fields,
    each applied to what the one before left."""
    path = new_workspace(spark, "app-collection")
    app_collection(spark, folder, cutoff).write.parquet(path)
    return apply_requests(spark.read.parquet(path), requests)


def restore_collection(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE, store=None) -> DataFrame:
    """The contacts of the keyed table as documents of their source, delivered to `store` in
    batches (by default a folder of Parquet files). Receipts and unreadable times are written
    beside it, in a new workspace."""
    base = new_workspace(spark, "restore-collection")
    spec = spec_named(spark, folder, CONTACT_SPEC)
    current_table(*history_tables(spark, folder), spec.table_name).write.parquet(f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    unreadable_times(table, spec, [spec.key_column]).write.parquet(f"{base}/unreadable")
    documents = as_documents(table, spec)
    receipts = deliver_documents(documents, store or ParquetFolderStore(f"{base}/delivered"), f"{spec.key_column}.oid", batch_size)
    receipts.write.parquet(f"{base}/receipts")
    return documents
