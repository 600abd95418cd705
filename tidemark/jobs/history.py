"""Ready-made reads over the keyed contact table's change history and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import contact_versions, history_tables, read_table
from tidemark.operators.intervals import covering_ranges, with_next_time
from tidemark.operators.merge import diff_commits as diff_commit_states
from tidemark.plans.store import new_workspace
from tidemark.sources import history as hist

CONTACT_TABLE = "user_contact"
SNAPSHOT_VIEW = "user_contact"

# The lineage and data columns a snapshot query selects, written in lower case on purpose:
# column names resolve case-insensitively in Spark SQL.
LINEAGE_QUERY = (
    "SELECT _commit_time, _record_key, _partition_path, _id, name, userid AS userId, "
    "updatetime AS updateTime FROM {view}"
)


def current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    history, log = history_tables(spark, folder)
    return hist.current_table(history, log, CONTACT_TABLE)


def read_snapshot(spark: SparkSession, folder: str, view: str = SNAPSHOT_VIEW) -> DataFrame:
    """The contact table at its latest finished commit, also exposed as SQL view `view`."""
    snap = current_contacts(spark, folder)
    snap.createOrReplaceTempView(view)
    return spark.table(view)


def select_with_lineage(spark: SparkSession, folder: str, view: str = SNAPSHOT_VIEW) -> DataFrame:
    """A SQL query over the snapshot view naming lineage and data columns in lower case."""
    read_snapshot(spark, folder, view)
    return spark.sql(LINEAGE_QUERY.format(view=view))


def count_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the contact table at its latest finished commit."""
    return current_contacts(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"))


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first `n` rows of the contact table in key order; the limit is the report."""
    return current_contacts(spark, folder).orderBy("_record_key").limit(n)


def read_changes_since(spark: SparkSession, folder: str, begin: str = "20240401000000") -> DataFrame:
    """Latest version of every contact key written by a finished commit after `begin`."""
    history, log = history_tables(spark, folder)
    return hist.read_changes_since(history, log, CONTACT_TABLE, begin)


def read_changes_between(
    spark: SparkSession, folder: str, begin: str = "20240301000000", end: str = "20240401000000"
) -> DataFrame:
    """Contact keys written in `(begin, end]`, each as it stood at `end`."""
    history, log = history_tables(spark, folder)
    return hist.read_changes_between(history, log, CONTACT_TABLE, begin, end)


def read_as_of_commit(spark: SparkSession, folder: str, end: str = "20240315000000") -> DataFrame:
    """The whole contact table as it stood at commit id `end`."""
    history, log = history_tables(spark, folder)
    return hist.read_as_of(history, log, CONTACT_TABLE, end)


def read_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every retained version of every contact key from finished commits."""
    history, log = history_tables(spark, folder)
    return hist.read_all_versions(history, log, CONTACT_TABLE)


def latest_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest finished commit id of each replicated table."""
    return hist.latest_commits(read_table(spark, folder, "commit_log"))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Resume point of the contact table: latest finished commit and its greatest change time."""
    history, log = history_tables(spark, folder)
    return hist.high_water_mark(history, log, CONTACT_TABLE)


def diff_commits(
    spark: SparkSession, folder: str, begin: str = "20240301000000", end: str = "20240401000000"
) -> DataFrame:
    """Contact keys written in `(begin, end]`, labelled insert, update or move."""
    history, log = history_tables(spark, folder)
    rows = hist.finished_rows(history, log, CONTACT_TABLE)
    return diff_commit_states(rows, begin, end)


def match_changes_to_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a contact with every finished sync run whose time range covers it. `seen`
    tells whether the run could see the change: it was captured when the range ended, and no newer
    version was."""
    versions = contact_versions(spark, folder).select(F.col("_id.oid").alias("_id"), "captured_at", "updateTime", "op").where("_id IS NOT NULL")
    followed = with_next_time(versions, "_id", "captured_at", "next_capture")
    changes = followed.where("op <> 'd' AND updateTime IS NOT NULL").drop("op").distinct()
    log = read_table(spark, folder, "commit_log").where((F.col("table_name") == CONTACT_TABLE) & (F.col("event") == "finish"))
    runs = log.select("commit_time", "mode", "range_begin", "range_end").distinct()
    covered = covering_ranges(changes, "updateTime", runs, "range_begin", "range_end")
    latest = F.col("next_capture").isNull() | (F.col("next_capture") > F.col("range_end"))
    seen = (F.col("captured_at") <= F.col("range_end")) & latest
    return covered.select("_id", "captured_at", "updateTime", "commit_time", "mode", seen.alias("seen"))


def summarize_commits(spark: SparkSession, folder: str) -> DataFrame:
    """What every finished commit of the contact table inserted, updated and moved, and how many
    rows the table had afterwards."""
    return hist.commit_states(*history_tables(spark, folder), CONTACT_TABLE)


def estimate_changed_keys(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """About how many contacts changed between any two commits, from one small sketch per commit.
    The sketches are stored at `summaries`, by default in a new workspace, and all ranges are
    answered from there."""
    path = summaries or new_workspace(spark, "key-sketches")
    hist.key_sketches(*history_tables(spark, folder), CONTACT_TABLE).write.parquet(path)
    return hist.estimated_changes(spark.read.parquet(path))


# Contacts changed in two ranges of commits whose numbers then differ.
COMPARED_RANGES_SQL = """
SELECT _record_key, m.userId, m.name,
  f._commit_time AS old_commit, f.mobile AS old_mobile, m._commit_time AS new_commit, m.mobile AS new_mobile
FROM changes_between(:begin, :middle) f JOIN changes_between(:middle, :end) m USING (_record_key)
WHERE f.mobile IS DISTINCT FROM m.mobile
"""


def compare_change_ranges(
    spark: SparkSession, folder: str, begin: str = "20240201000000", middle: str = "20240301000000", end: str = "20240401000000"
) -> DataFrame:
    """Contacts written in two successive ranges of commits whose number differs between them,
    selected in SQL from `changes_between`."""
    hist.register_changes_between(*history_tables(spark, folder), CONTACT_TABLE)
    return spark.sql(COMPARED_RANGES_SQL, {"begin": begin, "middle": middle, "end": end})
