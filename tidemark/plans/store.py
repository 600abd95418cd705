"""A keyed table kept as three ordinary Parquet tables under one folder.

- `current`: one row per key with lineage columns, partitioned by `dt` when the spec asks;
  this is the table registered in the catalog.
- `changes`: the rows each commit applied, partitioned by `_commit_time`, so reads of a
  commit range prune whole folders. A row with a record key but without a key and data says
  that the commit removed that key.
- `runs`: the run log, one `start` and one `finish` row per commit, with the recorded mark.
  It is only ever appended to. Trimming it, discarding an unfinished commit and expiring
  history are records too, so no stop can lose it.

A commit writes its batch to `changes` first (a dynamic overwrite of its own partition, so a
retried commit replaces rather than duplicates), then rewrites only the `current` partitions
the batch touches, then appends its `finish` record. Readers trust finished commits only;
after a failure `recover` rebuilds `current` from the finished rows of `changes`.

This is a Spark job over Parquet, not a storage engine: it assumes one writer per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.operators.normalize import LINEAGE_COLUMNS
from tidemark.sources import history as hist
from tidemark.spec import TableSpec, collected_instant

RUNS_SCHEMA = StructType(
    [
        StructField("commit_time", StringType()),
        StructField("table_name", StringType()),
        StructField("mode", StringType()),
        StructField("event", StringType()),
        StructField("range_begin", TimestampType()),
        StructField("range_end", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("mark", TimestampType()),
        StructField("n_rows", LongType()),
    ]
)
LOG_COLUMNS = ("commit_time", "table_name", "mode", "event", "range_begin", "range_end", "logged_at")

# Number of distinct partition values collected to the driver before refusing; months and
# commit ids are bounded by the calendar and the schedule, never by data volume.
MAX_PARTITION_VALUES = 100_000

# A merge lays months out anew once they have more small files than this on average.
SMALL_FILE_BYTES = 16 * 1024 * 1024
MAX_SMALL_FILES = 16


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for staging and checkpoints: the session's `spark.checkpoint.dir`.

    A local session that names none gets a folder under its warehouse directory; on a cluster
    the setting is required, since only the user knows which folders are shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidemark_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch root for one job run."""
    return f"{scratch_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds at least one data file (hidden and marker files aside).
    Listing stops at the first data file found."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def small_files(spark: SparkSession, path: str) -> int:
    """Number of data files of a table that are smaller than `SMALL_FILE_BYTES`."""
    p, fs = _hadoop_path(spark, path)
    files, n = fs.listFiles(p, True), 0
    while files.hasNext():
        file = files.next()
        n += file.getLen() < SMALL_FILE_BYTES and not file.getPath().getName().startswith(("_", "."))
    return n


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created itself."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_partitioned(spark: SparkSession, path: str, partition_cols: tuple[str, ...]) -> DataFrame:
    """Read a Parquet table keeping partition values as text (never inferred as numbers)."""
    inferred = spark.read.parquet(path).schema
    fields = [
        StructField(f.name, StringType(), True) if f.name in partition_cols else f for f in inferred.fields
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def keyed_layout(rows: DataFrame, key: str, partition_col: str | None = None, rebalance: bool = True):
    """A writer for a keyed table laid out for key lookups: rows rebalanced by partition (so
    a month holding a third of the rows is split over many tasks), sorted by key within each
    task so row-group statistics on the key are narrow, and a Parquet Bloom filter on the key
    in every file, sized by the file's keys. A lookup or semi-join on a few keys then skips most
    row groups. Rows that lie together by partition already need no `rebalance`."""
    if partition_col:
        rows = rows.hint("rebalance", partition_col) if rebalance else rows
        rows = rows.sortWithinPartitions(partition_col, key)
    else:
        rows = rows.sortWithinPartitions(key)
    sized = rows.write.option("parquet.bloom.filter.adaptive.enabled", "true")
    return sized.option(f"parquet.bloom.filter.enabled#{key}", "true")


def collect_values(df: DataFrame, col: str) -> list:
    rows = df.select(col).distinct().limit(MAX_PARTITION_VALUES + 1).collect()
    if len(rows) > MAX_PARTITION_VALUES:
        raise RuntimeError(f"more than {MAX_PARTITION_VALUES} distinct {col} values")
    return [r[0] for r in rows]


def in_values(col: str, values: list) -> F.Column:
    """Null-safe membership: a null value matches when None is among `values`."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def clear_partitions(spark: SparkSession, path: str, schema: StructType, part_col: str, values: list) -> None:
    """Remove the rows of the given partitions of a Parquet table through Spark SQL.

    Each partition is statically overwritten with zero rows, which is how a Spark user
    empties a partition; a temporary external catalog entry names the table meanwhile.
    """
    if not values:
        return
    name = f"tidemark_clear_{uuid.uuid4().hex[:12]}"
    data_fields = [f for f in schema.fields if f.name != part_col]
    empty_view = f"{name}_empty"
    spark.createDataFrame([], StructType(data_fields)).createOrReplaceTempView(empty_view)
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
    select_cols = ", ".join(f"`{f.name}`" for f in data_fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols_ddl}, `{part_col}` string) USING parquet "
        f"PARTITIONED BY (`{part_col}`) LOCATION '{path}'"
    )
    try:
        for v in values:
            spec = f"`{part_col}` = NULL" if v is None else f"`{part_col}` = '{v}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {select_cols} FROM {empty_view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty_view)


@dataclass
class KeyedStore:
    """Folder layout and low-level writes of one keyed table."""

    spark: SparkSession
    base: str
    spec: TableSpec
    # Schemas of the store's tables as last read, so a read does not list and sample every
    # partition folder again just to learn a schema; dropped whenever the table is written.
    _schemas: dict = field(default_factory=dict, repr=False, compare=False)

    def _read(self, path: str, partition_cols: tuple[str, ...]) -> DataFrame:
        known = self._schemas.get(path)
        if known is not None:
            return self.spark.read.schema(known).parquet(path)
        found = self.spark.read.option("mergeSchema", "true").parquet(path).schema
        text = [StructField(f.name, StringType()) if f.name in partition_cols else f for f in found.fields]
        self._schemas[path] = StructType(text)
        return self.spark.read.schema(self._schemas[path]).parquet(path)

    def forget_schema(self, path: str) -> None:
        self._schemas.pop(path, None)

    @property
    def current_path(self) -> str:
        return f"{self.base}/current"

    @property
    def changes_path(self) -> str:
        return f"{self.base}/changes"

    @property
    def runs_path(self) -> str:
        return f"{self.base}/runs"

    def staging_path(self, label: str) -> str:
        return f"{self.base}/_staging/{label}-{uuid.uuid4().hex[:8]}"

    @property
    def partition_cols(self) -> tuple[str, ...]:
        return ("dt",) if self.spec.is_partition else ()

    # ---- reads -------------------------------------------------------------------------

    def exists(self) -> bool:
        return path_exists(self.spark, self.runs_path)

    def _log(self) -> DataFrame:
        if not path_exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)

    def all_runs(self) -> DataFrame:
        """Start and finish records of every commit not discarded, trimmed ones included."""
        log = self._log()
        gone = log.where(F.col("event") == "discard").groupBy("commit_time").agg(F.max("logged_at").alias("gone_at"))
        records = log.where(F.col("event").isin("start", "finish")).join(gone, "commit_time", "left")
        live = records.where(F.col("gone_at").isNull() | (F.col("logged_at") > F.col("gone_at")))
        return live.select(*[f.name for f in RUNS_SCHEMA.fields])

    def _last_of(self, event: str) -> str | None:
        return self._log().where(F.col("event") == event).agg(F.max("commit_time")).first()[0]

    def runs(self) -> DataFrame:
        """The run log since it was last trimmed."""
        oldest = self._last_of("trim")
        return self.all_runs().where(F.col("commit_time") >= oldest) if oldest else self.all_runs()

    def oldest_readable(self) -> str | None:
        """The oldest commit whose state can still be read: that kept by retention or the latest
        full load, which drops what came before it. None before any commit."""
        return max(filter(None, (self._last_of("expire"), self.last_finished("full"))), default=None)

    def last_expired(self) -> str | None:
        """The oldest commit kept by the last retention that ran to its end."""
        return self._last_of("expired")

    def last_finished(self, mode: str | None = None) -> str | None:
        """Greatest finished commit id, of runs of one mode if given."""
        done = self.all_runs().where((F.col("event") == "finish") & (F.col("table_name") == self.spec.table_name))
        return done.where(F.col("mode") == mode if mode else F.lit(True)).agg(F.max("commit_time")).first()[0]

    def changes(self) -> DataFrame:
        """The whole change table, unfinished commits included."""
        return lineage_first(self._read(self.changes_path, ("_commit_time", "dt")))

    def current(self) -> DataFrame:
        df = self._read(self.current_path, self.partition_cols)
        return lineage_first(df)

    def finished_changes(self) -> DataFrame:
        """Rows of finished commits since the latest finished full load, which replaces all
        that came before it."""
        rows = hist.finished_rows(self.changes(), self.all_runs(), self.spec.table_name)
        full = self.last_finished("full")
        return rows.where(F.col("_commit_time") >= full) if full else rows

    def check_readable(self, commit: str) -> None:
        oldest = self.oldest_readable()
        if oldest and commit < oldest:
            raise ValueError(f"commit {commit} is older than the oldest retained commit {oldest}")

    def read_as_of(self, commit: str) -> DataFrame:
        """The table as it stood at a commit; raises for one that is no longer kept."""
        self.check_readable(commit)
        return self.state_after(self.finished_changes().where(F.col("_commit_time") <= commit))

    def state_after(self, changes: DataFrame) -> DataFrame:
        """The table that the given rows of the change table leave."""
        return hist.latest_row_per_key(changes).where(F.col(self.spec.key_column).isNotNull())

    def changes_after(self, commit: str | None, until: str | None = None) -> DataFrame:
        """The newest change of every key by a finished commit after `commit` (all, if None) and
        up to `until`, which raises if it is no longer kept. `is_deleted` marks removed keys,
        whose data columns are null."""
        rows = self.finished_changes()
        if until:
            self.check_readable(until)
            rows = rows.where(F.col("_commit_time") <= until)
        rows = hist.latest_row_per_key(rows.where(F.col("_commit_time") > commit) if commit else rows)
        key, lineage = self.spec.key_column, list(LINEAGE_COLUMNS)
        data = [c for c in rows.columns if c != key and c not in lineage]
        return rows.select(*lineage, F.col(key).isNull().alias("is_deleted"), F.col("_record_key").alias(key), *data)

    def resume_mark(self) -> datetime | None:
        """Mark in force: the recorded mark of the latest finished run, or, for a run log
        without recorded marks, the greatest change time among that commit's rows."""
        fin = self.runs().where(
            (F.col("table_name") == self.spec.table_name) & (F.col("event") == "finish")
        )
        last = fin.orderBy(F.col("commit_time").desc()).limit(1).collect()
        if not last:
            return None
        if last[0]["mark"] is not None:
            return collected_instant(last[0]["mark"])
        if not has_data(self.spark, self.changes_path):
            return None
        row = hist.high_water_mark(
            self.changes(), self.runs(), self.spec.table_name, self.spec.increment_by, self.spec.zone
        ).first()
        return collected_instant(row["mark"]) if row else None

    # ---- writes ------------------------------------------------------------------------

    def append_run(self, commit: str, mode: str, event: str, begin=None, end=None, mark=None, n_rows=None):
        """Add a record. Its `logged_at` is later than that of all others, whatever the clock says,
        since the order of records decides which of them a discarded commit loses."""
        last = self._log().agg(F.max("logged_at")).first()[0]
        now = datetime.now(timezone.utc)
        logged_at = max(now, collected_instant(last) + timedelta(microseconds=1)) if last else now
        row = (commit, self.spec.table_name, mode, event, begin, end, logged_at, mark, n_rows)
        self.spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def import_runs(self, runs: DataFrame) -> None:
        """Add records of another run log."""
        runs.select(*[f.name for f in RUNS_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(self.runs_path)

    def add_changes(self, rows: DataFrame) -> None:
        """Write further rows of commits that the change table already has."""
        self.forget_schema(self.changes_path)
        rows.write.partitionBy("_commit_time").mode("append").parquet(self.changes_path)

    def write_changes(self, rows: DataFrame, replace_all: bool = False) -> None:
        """Write commit rows under their `_commit_time` partition; `replace_all` starts a new
        change table, otherwise only the commits present in `rows` are replaced."""
        self.forget_schema(self.changes_path)
        w = rows.write.partitionBy("_commit_time")
        if replace_all:
            w.mode("overwrite").parquet(self.changes_path)
        else:
            w.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.changes_path)

    def write_current(self, rows: DataFrame) -> None:
        """Replace the whole current table."""
        self.forget_schema(self.current_path)
        key = self.spec.key_column
        if self.spec.is_partition:
            keyed_layout(rows, key, "dt").mode("overwrite").partitionBy("dt").parquet(self.current_path)
        else:
            keyed_layout(rows, key).mode("overwrite").parquet(self.current_path)

    def has_current(self) -> bool:
        return has_data(self.spark, self.current_path)

    def register(self) -> str | None:
        """Create or re-point the catalog entry `mon_<db>.<table>` and load its partitions;
        a table without rows yet is not registered."""
        if not self.has_current():
            return None
        return register_table(self.spark, self.spec, self.current_path, self.current().schema)


def lineage_first(df: DataFrame) -> DataFrame:
    """Columns in stored order: lineage first, then data columns, then `dt` if present."""
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in LINEAGE_COLUMNS and c != "dt"]
    tail = ["dt"] if "dt" in df.columns else []
    return df.select(*lineage, *rest, *tail)


def register_table(spark: SparkSession, spec: TableSpec, path: str, schema: StructType) -> str:
    """Register a Parquet folder as external catalog table `mon_<db>.<table>`.

    An existing entry pointing elsewhere is dropped first (external, so no files go). For a
    partitioned table every partition folder on disk is loaded, so the table is queryable
    by name at once.
    """
    name = spec.catalog_name
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.catalog_db}`")
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    fields = [f for f in schema.fields if f.name != "dt"]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    if spec.is_partition:
        spark.sql(
            f"CREATE TABLE {name} ({cols}, `dt` string) USING parquet PARTITIONED BY (`dt`) LOCATION '{path}'"
        )
        spark.catalog.recoverPartitions(name)
        # Folders of emptied months stay behind and would be listed as partitions.
        filled = {"__HIVE_DEFAULT_PARTITION__" if v is None else v for v in collect_values(spark.table(name), "dt")}
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
            value = row[0].removeprefix("dt=")
            if value not in filled:
                month = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{value}'"
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (dt = {month})")
    else:
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return name
