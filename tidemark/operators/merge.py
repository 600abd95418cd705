"""Keyed merges of a batch into a stored table, and change classification.

The stored table has one row per key across all partitions. A merge keeps stored rows whose
key is not in the batch and adds every batch row, so a key whose month changed exists only
under its new month. Both sides are shuffled on the key once; Spark picks a broadcast of
the batch when its measured size allows, under adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_stored_text


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_label(present: Column, old_dt: Column, new_dt: Column) -> Column:
    """'insert' when absent, 'move' when the month differs (null differs from a value), else 'update'."""
    return (
        F.when(~present, F.lit("insert"))
        .when(~_same(old_dt, new_dt), F.lit("move"))
        .otherwise(F.lit("update"))
    )


def classify_changes(batch: DataFrame, target: DataFrame, key: str = "_id") -> DataFrame:
    """Label each incoming key insert, update or move, with its old and new month."""
    stored = target.select(F.col(key).alias("_t_key"), F.col("dt").alias("old_dt"), F.lit(True).alias("_present"))
    j = batch.select(key, F.col("dt").alias("new_dt")).join(stored, F.col(key) == F.col("_t_key"), "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return j.select(
        key,
        change_label(present, F.col("old_dt"), F.col("new_dt")).alias("change"),
        "old_dt",
        "new_dt",
    )


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "_id") -> DataFrame:
    """Stored rows of keys absent from the batch plus every batch row; incoming always wins."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def upsert_newer_wins(
    target: DataFrame, batch: DataFrame, key: str = "_id", order_col: str = "updateTime", zone: str = "UTC"
) -> DataFrame:
    """Like `upsert_by_key`, but a stored row whose change time is later than the incoming
    one stays, lineage and month included. Times compare as instants read from stored text;
    null is earlier than any value, and on a tie the batch row wins."""
    t_time = parse_stored_text(F.col(f"_t.{order_col}"), zone)
    b_time = parse_stored_text(F.col(f"_b.{order_col}"), zone)
    keep_target = t_time.isNotNull() & (b_time.isNull() | (t_time > b_time))
    joined = target.alias("_t").join(batch.alias("_b"), F.col(f"_t.{key}") == F.col(f"_b.{key}"), "full_outer")
    cols = target.columns
    pick_target = F.col(f"_b.{key}").isNull() | (F.col(f"_t.{key}").isNotNull() & keep_target)
    return joined.select(
        *[F.when(pick_target, F.col(f"_t.{c}")).otherwise(F.col(f"_b.{c}")).alias(c) for c in cols]
    )


def touched_partitions(batch: DataFrame, target: DataFrame, key: str = "_id") -> DataFrame:
    """Month values a merge rewrites: every batch month and the old month of each batch key."""
    old = target.select(key, "dt").join(batch.select(key), key, "left_semi").select("dt")
    return batch.select("dt").unionByName(old).distinct()


def diff_commits(rows: DataFrame, begin: str, end: str) -> DataFrame:
    """For each key written by a commit in `(begin, end]`: its state at `begin` and at `end`.

    `rows` are change rows of finished commits. The state of a key at x is its row of the
    greatest commit at or before x. One aggregation per key over its rows up to `end` gives
    both states, with partial aggregation before the shuffle.
    """
    upto = rows.where(F.col("_commit_time") <= F.lit(end)).select("_record_key", "_commit_time", "dt")
    before = F.col("_commit_time") <= F.lit(begin)
    states = upto.groupBy("_record_key").agg(
        F.max(F.when(before, F.col("_commit_time"))).alias("old_commit"),
        F.max("_commit_time").alias("new_commit"),
        F.max_by("dt", F.when(before, F.col("_commit_time"))).alias("old_dt"),
        F.max_by("dt", F.col("_commit_time")).alias("new_dt"),
    )
    written = states.where(F.col("new_commit") > F.lit(begin))
    present = F.col("old_commit").isNotNull()
    return written.select(
        "_record_key",
        change_label(present, F.col("old_dt"), F.col("new_dt")).alias("change"),
        F.when(present, F.col("old_dt")).alias("old_dt"),
        "new_dt",
        "old_commit",
        "new_commit",
    )


def reconcile(table: DataFrame, source: DataFrame, key: str = "_id") -> DataFrame:
    """Keys where a stored table and the source's stored form disagree.

    'missing': in the source only; 'extra': in the table only; 'stale': in both with some
    data column or `dt` different, null equal to null. Lineage columns are ignored.
    """
    data_cols = [c for c in source.columns if c != key]
    t = table.select(key, *data_cols).alias("_t")
    s = source.select(key, *data_cols).alias("_s")
    j = t.join(s, F.col(f"_t.{key}") == F.col(f"_s.{key}"), "full_outer")
    in_t = F.col(f"_t.{key}").isNotNull()
    in_s = F.col(f"_s.{key}").isNotNull()
    same = F.lit(True)
    for c in data_cols:
        same = same & F.col(f"_t.{c}").eqNullSafe(F.col(f"_s.{c}"))
    status = (
        F.when(in_s & ~in_t, F.lit("missing"))
        .when(in_t & ~in_s, F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    out = j.select(
        F.coalesce(F.col(f"_t.{key}"), F.col(f"_s.{key}")).alias(key),
        status.alias("status"),
        F.col("_t.updateTime").alias("table_updateTime"),
        F.col("_s.updateTime").alias("source_updateTime"),
    )
    return out.where(F.col("status").isNotNull())


def known_keys(probes: DataFrame, key: str, targets: DataFrame, target_key: str) -> DataFrame:
    """(key, maybe_present): each distinct key of `probes` and whether `targets` may hold it. The
    answer is exact: both sides are reduced to their keys, which one join compares."""
    wanted = probes.select(key).where(F.col(key).isNotNull()).distinct()
    stored = targets.select(F.col(target_key).alias(key)).distinct().withColumn("maybe_present", F.lit(True))
    return wanted.join(stored, key, "left").na.fill(False, ["maybe_present"])
