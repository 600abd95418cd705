"""Time ranges, key sketches and the SQL function for changes, on small hand-made rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from tidemark.jobs import history as jobs
from tidemark.operators.intervals import covering_ranges, with_next_time
from tidemark.sources import history as hist

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_ranges_of_all_lengths(spark):
    hours = [-500_000, -30, 0, 1, 23, 24, 25, 24 * 40, 24 * 41, 24 * 2000, 24 * 30_000]
    spans = [(0, 0), (0, 24), (1, 24 * 40), (-40, 24 * 3000), (None, 30), (None, -600_000), (-400_000, 24 * 40_000), (24, 0), (0, None)]

    def at(hour):
        return None if hour is None else START + timedelta(hours=hour)

    rows = spark.createDataFrame([(i, at(h)) for i, h in enumerate(hours)] + [(99, None)], "id int, time timestamp")
    ranges = spark.createDataFrame([(i, at(a), at(b)) for i, (a, b) in enumerate(spans)], "range int, begin timestamp, end timestamp")
    covered = covering_ranges(rows, "time", ranges, "begin", "end")
    expected = {(i, j) for i, h in enumerate(hours) for j, (a, b) in enumerate(spans) if b is not None and (a is None or a <= h) and h <= b}
    assert sorted((r.id, r.range) for r in covered.collect()) == sorted(expected)
    assert covering_ranges(rows, "time", ranges.limit(0), "begin", "end").count() == 0


def test_next_time_of_a_key(spark):
    times = [("a", 0), ("a", 0), ("a", 1), ("a", 50), ("a", 51), ("b", 1), (None, 2)]
    rows = spark.createDataFrame([(k, START + timedelta(hours=h)) for k, h in times], "key string, time timestamp")
    got = sorted((r.key, r.time, r.next) for r in with_next_time(rows, "key", "time", "next").collect() if r.key)
    following = {("a", 0): 1, ("a", 1): 50, ("a", 50): 51}
    hours = [(k, int((t.timestamp() - START.timestamp()) // 3600), n and int((n.timestamp() - START.timestamp()) // 3600)) for k, t, n in got]
    assert hours == [(k, h, following.get((k, h))) for k, h in sorted(times[:-1])]


@pytest.fixture()
def tables(spark):
    """Four commits of overlapping keys, one that wrote nothing, and an unfinished one."""
    keys = {"1": range(0, 40_000), "2": range(20_000, 50_000), "4": range(100), "5": range(60_000, 60_500), "9": range(90_000)}
    rows = [spark.range(k.start, k.stop).selectExpr(f"'{c}' AS _commit_time", "CAST(id AS string) AS _record_key", f"IF(id < 10, '{c}', NULL) AS dt") for c, k in keys.items()]
    history = rows[0]
    for more in rows[1:]:
        history = history.union(more)
    log = spark.createDataFrame([(c, "t", "full" if c == "1" else "day", e) for c in "123459" for e in ("start", "finish") if (c, e) != ("9", "finish")], "commit_time string, table_name string, mode string, event string")
    return history, log, {c: set(k) for c, k in keys.items() if c != "9"}


def test_commit_states(tables):
    history, log, _ = tables
    assert [tuple(r) for r in hist.commit_states(history, log, "t").orderBy("commit_time").collect()] == [
        ("1", "full", 40_000, 40_000, 0, 0, 40_000), ("2", "day", 30_000, 10_000, 20_000, 0, 50_000), ("3", "day", 0, 0, 0, 0, 50_000),
        ("4", "day", 100, 0, 90, 10, 50_000), ("5", "day", 500, 500, 0, 0, 50_500),
    ]


def test_estimates_come_from_small_sketches(tables, workdir, spark):
    history, log, keys = tables
    hist.key_sketches(history, log, "t").write.parquet(f"{workdir}/sketches")
    sketches = spark.read.parquet(f"{workdir}/sketches")
    assert sketches.selectExpr("max(length(sketch)) AS n").first().n < 20_000
    got = {(r.begin_commit, r.end_commit): r.n_keys for r in hist.estimated_changes(sketches).collect()}
    assert len(got) == 10
    for (begin, end), n in got.items():
        exact = len(set().union(*(k for c, k in keys.items() if begin < c <= end)))
        assert abs(n - exact) <= 0.05 * exact


def test_changes_between_in_sql(spark, tables):
    history, log, _ = tables
    hist.register_changes_between(history.where("_commit_time > '1'"), log, "t")
    assert spark.sql("SELECT count(*) AS n, max(_commit_time) AS last FROM changes_between('2', '5')").first() == (600, "5")
    assert spark.sql("SELECT * FROM changes_between('5', '8')").count() == 0
    with pytest.raises(PySparkException, match="older than the oldest retained"):
        spark.sql("SELECT * FROM changes_between('0', '1')").collect()


def test_changes_meet_their_runs_by_equal_keys(spark, small):
    plan = io.StringIO()
    with redirect_stdout(plan):
        jobs.match_changes_to_runs(spark, small).explain()
    assert "NestedLoop" not in plan.getvalue() and "Cartesian" not in plan.getvalue()
