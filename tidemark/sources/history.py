"""Reads over a keyed table's change history and run log.

The change table holds one row per key written by each commit, with lineage columns
`_commit_time`, `_record_key` and `_partition_path`. The run log holds `start` and `finish`
events per commit. Only commits with a `finish` event count; rows of a commit that never
finished are invisible to every read. Commit ids are 14-digit text and compare as text.

Finished commit ids are few (one per run, bounded by the schedule, not by data volume), so
they are collected and applied as an `IN` filter, which reaches the scan as a pushed-down
predicate and prunes `_commit_time` partitions of a partitioned change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_stored_text

# Beyond this many finished commits the filter becomes a join instead of an IN list.
MAX_INLINE_COMMITS = 20_000


def finished_commit_ids(run_log: DataFrame, table_name: str) -> DataFrame:
    return (
        run_log.where((F.col("table_name") == table_name) & (F.col("event") == "finish"))
        .select(F.col("commit_time").alias("_commit_time"))
        .distinct()
    )


def finished_commit_list(run_log: DataFrame, table_name: str) -> list[str] | None:
    ids = finished_commit_ids(run_log, table_name)
    rows = ids.limit(MAX_INLINE_COMMITS + 1).collect()
    if len(rows) > MAX_INLINE_COMMITS:
        return None
    return sorted(r[0] for r in rows)


def finished_rows(history: DataFrame, run_log: DataFrame, table_name: str) -> DataFrame:
    """Change rows of finished commits only."""
    ids = finished_commit_list(run_log, table_name)
    if ids is None:
        return history.join(finished_commit_ids(run_log, table_name), "_commit_time", "left_semi")
    return history.where(F.col("_commit_time").isin(ids))


def latest_row_per_key(rows: DataFrame, key: str = "_record_key") -> DataFrame:
    """Each key's row of its greatest commit id."""
    w = Window.partitionBy(key).orderBy(F.col("_commit_time").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_table(history: DataFrame, run_log: DataFrame, table_name: str) -> DataFrame:
    """The keyed table at its latest finished commit: each key's newest finished row."""
    return latest_row_per_key(finished_rows(history, run_log, table_name))


def read_as_of(history: DataFrame, run_log: DataFrame, table_name: str, end: str) -> DataFrame:
    """Point-in-time read: each key's row of the greatest finished commit at or before `end`."""
    rows = finished_rows(history, run_log, table_name).where(F.col("_commit_time") <= F.lit(end))
    return latest_row_per_key(rows)


def read_changes_since(history: DataFrame, run_log: DataFrame, table_name: str, begin: str) -> DataFrame:
    """Latest version of every key written by a finished commit after `begin` (exclusive)."""
    rows = finished_rows(history, run_log, table_name).where(F.col("_commit_time") > F.lit(begin))
    return latest_row_per_key(rows)


def oldest_retained_commit(history: DataFrame, run_log: DataFrame, table_name: str) -> str | None:
    """The commit up to which retention last dropped rows, from its record in the run log. Without
    one, the oldest commit that has rows."""
    kept = run_log.where((F.col("table_name") == table_name) & (F.col("event") == "expire")).agg(F.max("commit_time")).first()[0]
    return kept or finished_rows(history, run_log, table_name).agg(F.min("_commit_time")).first()[0]


def read_changes_between(
    history: DataFrame, run_log: DataFrame, table_name: str, begin: str, end: str
) -> DataFrame:
    """Keys written by finished commits in `(begin, end]`, each as it stood at `end`.

    The row of a key's greatest finished commit at or before `end` is the one within the
    range, so the range filter is applied before the window. An `end` older than the oldest
    retained commit cannot be answered and raises.
    """
    oldest = oldest_retained_commit(history, run_log, table_name)
    if oldest is not None and end < oldest:
        raise ValueError(f"end {end} is older than the oldest retained commit {oldest}")
    rows = finished_rows(history, run_log, table_name).where(
        (F.col("_commit_time") > F.lit(begin)) & (F.col("_commit_time") <= F.lit(end))
    )
    return latest_row_per_key(rows)


def read_all_versions(history: DataFrame, run_log: DataFrame, table_name: str) -> DataFrame:
    """Every retained row of every finished commit, superseded versions included."""
    return finished_rows(history, run_log, table_name)


def latest_commits(run_log: DataFrame) -> DataFrame:
    """Greatest finished commit id of each table in the run log."""
    return (
        run_log.where(F.col("event") == "finish")
        .groupBy("table_name")
        .agg(F.max("commit_time").alias("commit_time"))
    )


def high_water_mark(
    history: DataFrame, run_log: DataFrame, table_name: str, column: str = "updateTime", zone: str = "UTC"
) -> DataFrame:
    """One row: the latest finished commit and the greatest `column` among its rows.

    The stored text is read back as an instant in the spec's zone; unparseable text is
    ignored. The one-row commit id is joined back to the history, which Spark turns into a
    broadcast of a single value and dynamic pruning of the commit partitions.
    """
    last = (
        run_log.where((F.col("table_name") == table_name) & (F.col("event") == "finish"))
        .agg(F.max("commit_time").alias("commit_time"))
    )
    rows = history.select("_commit_time", parse_stored_text(column, zone).alias("_mark"))
    marks = (
        rows.join(F.broadcast(last), rows["_commit_time"] == last["commit_time"], "left_semi")
        .groupBy("_commit_time")
        .agg(F.max("_mark").alias("mark"))
    )
    joined = last.join(marks, last["commit_time"] == marks["_commit_time"], "left")
    return joined.select("commit_time", "mark")


def commit_states(history: DataFrame, run_log: DataFrame, table_name: str) -> DataFrame:
    """One row per finished commit: its mode, what it did to the table's keys, and the table's
    rows afterwards, also for commits that wrote nothing.

    A key has at most one row per commit, so comparing each with the one before takes one window
    per key. The running sum then only covers one row per commit."""
    done = run_log.where((F.col("table_name") == table_name) & (F.col("event") == "finish"))
    commits = done.groupBy("commit_time").agg(F.max("mode").alias("mode"))
    before = Window.partitionBy("_record_key").orderBy("_commit_time")
    written = finished_rows(history, run_log, table_name).select(
        "_commit_time",
        F.lag(F.lit(True), 1, False).over(before).alias("known"),
        F.col("dt").eqNullSafe(F.lag("dt").over(before)).alias("stayed"),
    )
    new, moved = ~F.col("known"), F.col("known") & ~F.col("stayed")
    counts = written.groupBy(F.col("_commit_time").alias("commit_time")).agg(
        F.count("*").alias("n_written"), F.count_if(new).alias("n_inserted"), F.count_if(~new & ~moved).alias("n_updated"), F.count_if(moved).alias("n_moved")
    )
    rows = F.sum("n_inserted").over(Window.orderBy("commit_time"))
    return commits.join(counts, "commit_time", "left").na.fill(0).withColumn("n_rows", rows)


# Precision of the key sketches: 2 to this power registers, a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def key_sketches(history: DataFrame, run_log: DataFrame, table_name: str) -> DataFrame:
    """(commit_time, sketch): a few kilobytes per finished commit that stand for the set of keys it
    wrote; null if it wrote none. Sketches of several commits can be united."""
    sketches = finished_rows(history, run_log, table_name).groupBy(F.col("_commit_time").alias("commit_time")).agg(
        F.hll_sketch_agg("_record_key", SKETCH_PRECISION).alias("sketch")
    )
    return finished_commit_ids(run_log, table_name).withColumnRenamed("_commit_time", "commit_time").join(sketches, "commit_time", "left")


def estimated_changes(sketches: DataFrame) -> DataFrame:
    """(begin_commit, end_commit, n_keys): about how many distinct keys were written after one
    commit and up to another, for every pair of `sketches` (commit_time, sketch).

    For each first commit the later sketches are united one after the other, so a pair costs one
    union, however many commits lie between."""
    begins = sorted(r[0] for r in sketches.select("commit_time").collect())
    earlier = F.filter(F.array(*map(F.lit, begins)).cast("array<string>"), lambda c: c < F.col("commit_time"))
    pairs = sketches.select(F.explode(earlier).alias("begin_commit"), F.col("commit_time").alias("end_commit"), "sketch")
    united = F.hll_union_agg("sketch").over(Window.partitionBy("begin_commit").orderBy("end_commit"))
    return pairs.select("begin_commit", "end_commit", F.coalesce(F.hll_sketch_estimate(united), F.lit(0)).cast("double").alias("n_keys"))


CHANGES_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(begin STRING, end STRING)
RETURNS TABLE ({columns})
RETURN SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) AS _rank
  FROM {rows}
  WHERE _commit_time > {name}.begin AND _commit_time <= if(
    {name}.end < '{oldest}',
    raise_error(concat('end ', {name}.end, ' is older than the oldest retained commit')),
    {name}.end)
) WHERE _rank = 1
"""


def register_changes_between(history: DataFrame, run_log: DataFrame, table_name: str, name: str = "changes_between") -> None:
    """Offer `SELECT ... FROM changes_between(begin, end)` to this session's SQL users: the rows of
    `read_changes_between` for any two commit ids. The finished rows are also a view,
    `<name>_rows`."""
    rows = finished_rows(history, run_log, table_name)
    rows.createOrReplaceTempView(f"{name}_rows")
    oldest = oldest_retained_commit(history, run_log, table_name) or ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    names = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(CHANGES_FUNCTION_SQL.format(name=name, rows=f"{name}_rows", columns=columns, names=names, oldest=oldest))
