"""Continuous replication of a change stream into a keyed table with Structured Streaming.

The source is any streaming DataFrame of captured versions (document fields plus `op` and
`captured_at`), typically a file stream over the capture folder. Each micro-batch is applied
in `foreachBatch` as one commit of the keyed store:

1. Rows without a key are dropped, and each key keeps its newest version in the batch by
   the same order the batch reads use: `captured_at`, then `updateTime` (null lowest), then a
   hash of the whole row. This is one `max_by` aggregation, partial before the shuffle.
2. The `seen` table (one row per key ever seen: its newest ordering and whether that version
   was a delete, partitioned into hash buckets) is read for the buckets the batch touches.
   Only versions newer than what was seen go on, so a late, older version never overrides
   a newer one, replays change nothing, and a deleted key stays deleted.
3. Newer documents are upserted and newer deletes removed through the keyed store's merge,
   which appends both to the change table and rewrites only touched month partitions.
4. The touched `seen` buckets are rewritten last.

A micro-batch that is run again after a failure finds its commit either unfinished (and writes
it again) or finished (and only notes the versions as seen), so a restart from the checkpoint
neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import sync as runs
from tidemark.plans.store import KeyedStore, collect_values, path_exists
from tidemark.sources.collection import key_text, row_hash
from tidemark.spec import collected_instant

DEFAULT_BUCKETS = 64
ORDER = "_order"


def commit_of_batch(batch_id: int) -> str:
    """The commit id of micro-batch `batch_id`: 14 digits, increasing with the batch."""
    return f"{batch_id:014d}"


def _newest_per_key(batch: DataFrame, key: str) -> DataFrame:
    k = key_text(batch, key)
    order = F.struct(
        F.col("captured_at").alias("c"),
        (F.col("updateTime") if "updateTime" in batch.columns else F.lit(None).cast("timestamp")).alias("u"),
        row_hash(batch).alias("h"),
    )
    cols = batch.columns
    newest = (
        batch.where(k.isNotNull())
        .groupBy(k.alias("_k"))
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"), F.max(order).alias(ORDER))
    )
    return newest.select("_k", ORDER, *[F.col(f"_row.{c}").alias(c) for c in cols])


class StreamUpsert:
    """The `foreachBatch` handler of one keyed store."""

    def __init__(self, store: KeyedStore, buckets: int = DEFAULT_BUCKETS, first_commit: int = 0):
        self.store = store
        self.buckets = buckets
        self.first_commit = first_commit

    @property
    def seen_path(self) -> str:
        return f"{self.store.base}/seen"

    def _bucket(self, col: str):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = self.store.spec.key_column
        newest = _newest_per_key(batch, key).withColumn("_bucket", self._bucket("_k")).checkpoint(eager=True)
        if newest.isEmpty():
            return
        buckets = collect_values(newest, "_bucket")
        has_seen = path_exists(spark, self.seen_path)
        fresh = newest
        if has_seen:
            seen = self._seen(spark, buckets).select("_k", F.col(ORDER).alias("_seen"))
            fresh = newest.join(seen, "_k", "left").where(
                F.col("_seen").isNull() | (F.col(ORDER) > F.col("_seen"))
            ).drop("_seen")
        fresh = fresh.checkpoint(eager=True)
        if fresh.isEmpty():
            return
        upserts = fresh.where(F.col("op") != F.lit("d")).drop("_k", ORDER, "_bucket")
        deletes = fresh.where(F.col("op") == F.lit("d")).select(F.col("_k").alias(key))
        last_capture = collected_instant(fresh.agg(F.max("captured_at")).first()[0])
        commit = commit_of_batch(self.first_commit + batch_id)
        if commit > (self.store.last_finished() or ""):
            runs.merge_commit(self.store, upserts, commit, "stream", None, last_capture, removed_keys=deletes)
        latest = fresh.select("_k", ORDER, (F.col("op") == F.lit("d")).alias("_deleted"), "_bucket")
        if has_seen:
            kept = self._seen(spark, buckets).join(latest.select("_k"), "_k", "left_anti")
            latest = kept.unionByName(latest)
        latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(
            self.seen_path
        )

    def _seen(self, spark: SparkSession, buckets: list) -> DataFrame:
        """Seen keys of the given buckets; the bucket filter prunes the other folders."""
        seen = spark.read.parquet(self.seen_path)
        return seen.where(F.col("_bucket").isin(buckets)).select("_k", ORDER, "_deleted", "_bucket")


def start_stream_upsert(
    source: DataFrame,
    store: KeyedStore,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
    first_commit: int = 0,
) -> StreamingQuery:
    """Start applying the streaming `source` to `store`, with progress in `checkpoint`.

    `available_now` processes what is there and stops (a scheduled catch-up run); otherwise
    the query runs continuously, every `processing_time` if given. A stream that starts a new
    checkpoint on an existing table numbers its commits from `first_commit`.
    """
    writer = source.writeStream.foreachBatch(StreamUpsert(store, buckets, first_commit)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def versions_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of captured versions at `path` (a folder of files, or one file), read
    with a declared schema. A single file is named by a one-name glob, since a plain path
    of a file stream must be a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_folder(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
