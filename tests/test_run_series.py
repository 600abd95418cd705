"""The ten-run replication series against a brute-force replay: each run's source state and
stored form come from DuckDB, the mark in force and the upserts are tracked in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from compare import canon, spark_rows
from tidemark.jobs import syncs
from tidemark.jobs.common import contact_versions
from tidemark.jobs.syncs import sync_run_series_contacts
from tidemark.plans.increments import candidate_versions

STATE_AT = """
WITH latest AS (
  SELECT * FROM read_parquet('{folder}/contact_versions.parquet')
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '{cutoff}+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
)
SELECT updateTime AS raw_update,
       struct_extract(_id, 'oid') AS _record_key,
       coalesce(strftime(createTime AT TIME ZONE 'UTC', '%Y%m'), 'default') AS _partition_path,
       struct_extract(_id, 'oid') AS _id,
       strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime, deleted, mobile, name,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, userId,
       strftime(reportTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS reportTime,
       strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt
FROM latest WHERE op <> 'd'
"""


def brute_force_series(folder: str) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    utc = dt.timezone.utc
    table: dict[str, tuple] = {}
    mark = None
    first = dt.datetime(2024, 5, 1, tzinfo=utc)
    for i in range(10):
        cutoff = first + dt.timedelta(days=3 * i)
        commit = cutoff.strftime("%Y%m%d%H%M%S")
        cur = con.execute(STATE_AT.format(folder=folder, cutoff=cutoff.strftime("%Y-%m-%d %H:%M:%S")))
        cols = [d[0] for d in cur.description]
        rows = [dict(zip(cols, r)) for r in cur.fetchall()]
        if i == 0:
            batch = rows
            table = {}
        else:
            batch = [r for r in rows if r["raw_update"] is not None and (mark is None or r["raw_update"] >= mark)
                     and r["raw_update"] <= cutoff]
        if not batch:
            continue
        for r in batch:
            table[r["_id"]] = (commit, *[r[c] for c in cols[1:]])
        written = [r["raw_update"] for r in batch if r["raw_update"] is not None]
        mark = min(max(written), cutoff) if written else mark
    return table


def test_run_series_matches_brute_force(spark, small):
    got_cols, got = spark_rows(sync_run_series_contacts(spark, small))
    expected = brute_force_series(small)
    assert got_cols[:3] == ["_commit_time", "_record_key", "_partition_path"]
    assert sum(got.values()) == len(expected)
    assert got == Counter(canon(v) for v in expected.values())


def test_increments_of_a_series_compare_changed_documents_only(spark, small, monkeypatch):
    compared = []

    def noted(versions, *args):
        compared.append(candidate_versions(versions, *args))
        return compared[-1]

    monkeypatch.setattr(syncs, "candidate_versions", noted)
    sync_run_series_contacts(spark, small, runs_count=2)
    (versions,) = compared
    assert 0 < versions.count() < contact_versions(spark, small).count() / 2
