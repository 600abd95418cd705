"""Reading the part of a collection that changed.

Whether a document belongs to an increment depends on its newest version, so versions must be
compared first. Only documents with some version in the increment can belong to it, though:
their keys are found by a narrow scan, and all other versions are left out before the
comparison shuffles whole rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace
from tidemark.sources.collection import collection_at, key_text
from tidemark.spec import instant

# Largest set of keys, in bytes of text, that is sent to every task. Beyond it, the increment is
# a good part of the collection, and all versions are compared.
BROADCAST_LIMIT_BYTES = 96 * 1024 * 1024


def few_enough(keys: DataFrame, column: str) -> bool:
    """Whether the keys can be sent to every task, so that a join with them moves no other rows."""
    size = F.sum(F.octet_length(F.col(column).cast("string")) + 16)
    return keys.agg(F.coalesce(size, F.lit(0))).first()[0] <= BROADCAST_LIMIT_BYTES


def candidate_versions(versions: DataFrame, cutoff: datetime | str, changed: Column, key: str = "_id") -> DataFrame:
    """All versions of the documents of which any version up to `cutoff` meets `changed`."""
    spark = versions.sparkSession
    met = versions.where(changed & (F.col("captured_at") <= F.lit(instant(cutoff))))
    path = new_workspace(spark, "changed-keys")
    met.select(key_text(versions, key).alias("_changed")).where("_changed IS NOT NULL").distinct().write.parquet(path)
    keys = spark.read.schema("_changed string").parquet(path)
    if not few_enough(keys, "_changed"):
        return versions
    return versions.join(F.broadcast(keys), key_text(versions, key) == F.col("_changed"), "left_semi")


def changed_documents(
    versions: DataFrame,
    cutoff: datetime | str,
    changed: Column,
    key: str = "_id",
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """The documents of the collection at `cutoff` that meet `changed`, a condition on the
    change time; `columns` as in `collection_at`."""
    return collection_at(candidate_versions(versions, cutoff, changed, key), cutoff, key, columns).where(changed)
