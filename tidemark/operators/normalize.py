"""Turning raw documents into warehouse rows.

The stored form of a document under a spec: the class tag dropped, the object-id key
flattened to its hex text, for partitioned specs a `dt` month key derived from the partition
column's instant, and each declared time column rewritten as millisecond text in the spec's
zone. `dt` is taken before the time columns become text. All steps are native column
expressions, so the whole normalization is one projection inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.functions.timefmt import month_key, stored_text
from tidemark.sources.collection import CAPTURE_COLUMNS, scan_projected
from tidemark.spec import TableSpec

LINEAGE_COLUMNS = ("_commit_time", "_record_key", "_partition_path")
DEFAULT_PARTITION_PATH = "default"


def drop_class_column(df: DataFrame) -> DataFrame:
    """Remove the `_class` tag; a frame without one comes back unchanged."""
    return df.drop("_class")


def flatten_object_id(df: DataFrame, key: str = "_id") -> DataFrame:
    """Replace an object-id struct key with its `oid` text; other keys pass through."""
    if key not in df.columns:
        return df
    dtype = df.schema[key].dataType
    if isinstance(dtype, StructType) and "oid" in dtype.fieldNames():
        return df.withColumn(key, F.col(key).getField("oid"))
    return df


def derive_month_partition(df: DataFrame, source: str, zone: str = "UTC", name: str = "dt") -> DataFrame:
    """Add `name` = `yyyyMM` of instant column `source` in `zone`; null gives null."""
    if source in df.columns:
        return df.withColumn(name, month_key(source, zone))
    return df.withColumn(name, F.lit(None).cast(StringType()))


def format_time_columns(df: DataFrame, columns, zone: str = "UTC") -> DataFrame:
    """Rewrite each declared time column in place as `yyyy-MM-dd HH:mm:ss.SSS` text.

    A declared column missing from the batch is added as a typed null, so batches that
    happen to lack a rarely set field still have the table's shape.
    """
    out = {}
    for c in columns:
        if c not in df.columns:
            out[c] = F.lit(None).cast(StringType())
        elif isinstance(df.schema[c].dataType, StringType):
            out[c] = F.col(c)
        else:
            out[c] = stored_text(c, zone)
    return df.withColumns(out) if out else df


def normalize_documents(df: DataFrame, spec: TableSpec, project: bool = True) -> DataFrame:
    """Stored form of raw documents under `spec`: add dt, project, drop the tag, flatten, format.

    The month is taken before the projection, so the partition column need not be kept."""
    docs = df.drop(*[c for c in CAPTURE_COLUMNS if c in df.columns])
    if spec.is_partition:
        src = spec.partition_by
        if src in docs.columns and isinstance(docs.schema[src].dataType, StringType):
            raise TypeError(f"partition column {src} must be an instant, not text")
        docs = derive_month_partition(docs, src, spec.zone)
    if project:
        listed = [*spec.table_columns, *["dt"] * (spec.is_partition and bool(spec.table_columns))]
        docs = scan_projected(docs, listed, spec.key_column)
    docs = drop_class_column(docs)
    docs = flatten_object_id(docs, spec.key_column)
    return format_time_columns(docs, spec.time_columns, spec.zone)


def normalize_with_cast(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Legacy normalization: drop the tag, read `createTime` as a timestamp (bad text gives
    null), add `dt` from it unconditionally and render `createTime` as millisecond text.
    The key and `updateTime` are left as they are."""
    docs = drop_class_column(df)
    created = F.col("createTime").try_cast("timestamp")
    docs = docs.withColumn("createTime", created)
    docs = docs.withColumn("dt", month_key("createTime", zone))
    return docs.withColumn("createTime", stored_text("createTime", zone))


def partition_path(spec: TableSpec):
    if spec.is_partition:
        return F.coalesce(F.col("dt"), F.lit(DEFAULT_PARTITION_PATH))
    return F.lit("")


def stamp_lineage(df: DataFrame, commit: str, spec: TableSpec) -> DataFrame:
    """Prefix each stored row with its commit id, record key and partition path."""
    lineage = [
        F.lit(commit).alias("_commit_time"),
        F.col(spec.key_column).cast("string").alias("_record_key"),
        partition_path(spec).alias("_partition_path"),
    ]
    return df.select(*lineage, *[F.col(c) for c in df.columns if c not in LINEAGE_COLUMNS])
