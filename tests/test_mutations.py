"""Bulk mutations: the log replay against a brute-force sequential replay, hand-built edge
cases, and exactly-once batched delivery."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import canon
from tidemark.jobs import mutations as jobs
from tidemark.operators import mutations as mu
from tidemark.operators.delivery import ParquetFolderStore, deliver_batched
from tidemark.operators.replay import apply_request_log

FIELDS = mu.MUTABLE_FIELDS
DOC_SCHEMA = (
    "_id string, appName string, createTime timestamp, updateTime timestamp, type int, source string, "
    "appPackageName string, _class string"
)
REQ_SCHEMA = (
    "seq bigint, op string, match_id string, match_package string, doc_id string, appName string, type int, "
    "source string, appPackageName string, createTime timestamp, updateTime timestamp, set_fields array<string>, "
    "upsert boolean, issued_at timestamp"
)


def brute_force(docs: list[dict], reqs: list[dict]) -> dict[str, dict]:
    """Apply requests one at a time in seq order by scanning the whole collection each time."""
    state = {d["_id"]: {k: v for k, v in d.items() if k != "_id"} for d in docs}
    seen = set()
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        new = {**{f: r[f] for f in FIELDS}, "_class": None}
        op = r["op"]

        def matches():
            if r["match_id"] is not None:
                return [k for k in state if k == r["match_id"]]
            if r["match_package"] is not None:
                return sorted(k for k, d in state.items() if d["appPackageName"] == r["match_package"])
            return []

        if op == "insert":
            if r["doc_id"] is not None and r["doc_id"] not in state:
                state[r["doc_id"]] = new
        elif op == "replace_one":
            if r["match_id"] is not None and r["match_id"] in state:
                state[r["match_id"]] = new
            elif r["upsert"] and r["doc_id"] is not None:
                state[r["doc_id"]] = new
        elif op == "update_one":
            hit = matches()
            if hit:
                for f in r["set_fields"] or []:
                    if f in FIELDS:
                        state[hit[0]][f] = r[f]
        elif op == "delete_one":
            hit = matches()
            if hit:
                del state[hit[0]]
        elif op == "delete_many" and r["match_package"] is not None:
            for k in [k for k, d in state.items() if d["appPackageName"] == r["match_package"]]:
                del state[k]
    return state


def as_state(df) -> dict:
    out = {}
    for row in df.collect():
        d = row.asDict()
        key = d.pop("_id")
        out[key] = {k: canon(v) for k, v in d.items()}
    return out


def canon_state(state: dict) -> dict:
    return {k: {f: canon(v) for f, v in d.items()} for k, d in state.items()}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_log_replay_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    target = jobs.app_collection(spark, folder)
    reqs = jobs.app_requests(spark, folder)
    expected = brute_force([r.asDict() for r in target.collect()], [r.asDict() for r in reqs.collect()])
    got = as_state(jobs.apply_request_log(spark, folder))
    assert got == canon_state(expected)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def small_collection(spark):
    # Made-up documents: three share one package, one has no package.
    rows = [
        ("a1", "A", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), 1, "0", "com.hot", "x"),
        ("a2", "B", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), 2, "01", "com.hot", None),
        ("a3", "C", None, None, None, None, "com.hot", None),
        ("b1", " D ", ts("2024-02-01 00:00:00"), None, 0, "0 ", None, None),
        ("c1", "E", ts("2024-03-01 00:00:00"), ts("2024-03-01 00:00:00"), 3, "1", "com.cold", None),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def req(seq, op, match_id=None, match_package=None, doc_id=None, appName=None, type_=None, source=None,
        package=None, set_fields=None, upsert=None):
    return (seq, op, match_id, match_package, doc_id, appName, type_, source, package, None, None, set_fields,
            upsert, ts("2024-07-02 00:00:00"))


def test_replay_edge_cases(spark, small_collection):
    reqs = spark.createDataFrame(
        [
            req(1, "delete_one", match_package="com.hot"),             # removes a1
            req(1, "delete_one", match_package="com.hot"),             # copy of request 1
            req(2, "update_one", match_package="com.hot", package="com.cold", set_fields=["appPackageName"]),  # a2 moves
            req(3, "delete_one", match_package="com.hot"),             # now removes a3
            req(4, "insert", doc_id="a1", appName="new", package="com.hot"),  # a1 is free again
            req(5, "insert", doc_id="c1", appName="dup"),              # rejected: exists
            req(6, "delete_many", match_package="com.cold"),           # removes c1 and a2
            req(7, "update_one", match_id="b1", appName=None, set_fields=["appName"]),  # sets null
            req(8, "replace_one", match_id="zz", doc_id="z9", appName="up", upsert=True),
            req(9, "replace_one", match_id="zz", doc_id="z8", appName="no", upsert=None),
            req(10, "update_one"),                                     # matches nothing
            req(11, "delete_many"),                                    # null package matches nothing
        ],
        REQ_SCHEMA,
    )
    got = as_state(apply_request_log(small_collection, reqs))
    expected = brute_force(
        [r.asDict() for r in small_collection.collect()], [r.asDict() for r in reqs.collect()]
    )
    assert got == canon_state(expected)
    assert set(got) == {"a1", "b1", "z9"}
    assert got["b1"]["appName"] is None
    assert got["a1"]["appName"] == "new"


def test_bulk_ops_on_made_up_rows(spark, small_collection):
    reqs = spark.createDataFrame(
        [
            req(1, "delete_one", match_package="com.hot"),
            req(2, "delete_one", match_package="com.hot"),
            req(3, "delete_one", match_id="c1"),
            req(4, "delete_one", match_id="c1"),
            req(5, "insert", doc_id="n1"),
            req(6, "insert", doc_id="n1"),
            req(7, "insert", doc_id="b1"),
            req(8, "insert", doc_id="n2", appName="ok"),
            req(9, "update_one", match_package="com.hot", appName="X", set_fields=["appName"]),
            req(10, "update_one", match_package="com.hot", type_=9, set_fields=["type"]),
            req(11, "update_one", match_package="com.hot", appName="Y", set_fields=["appName"]),
        ],
        REQ_SCHEMA,
    )
    left = {r["_id"] for r in mu.bulk_delete_one(small_collection, reqs).collect()}
    assert left == {"a3", "b1"}
    inserted = {r["_id"] for r in mu.bulk_insert(small_collection, reqs).collect()}
    assert inserted == {"a1", "a2", "a3", "b1", "c1", "n2"}
    _, rejected = mu.insert_checked(small_collection, reqs)
    assert {(r["seq"], r["reason"]) for r in rejected.collect()} == {
        (5, "repeated_doc_id"), (6, "repeated_doc_id"), (7, "key_exists")
    }
    updated = {r["_id"]: r for r in mu.bulk_update_one(small_collection, reqs).collect()}
    assert updated["a1"]["appName"] == "Y" and updated["a1"]["type"] == 9
    assert updated["a2"]["appName"] == "B"


def test_batched_delivery_is_exactly_once(spark, medium, tmp_path):
    reqs = jobs.app_requests(spark, medium).repartition(5)
    store = ParquetFolderStore(str(tmp_path / "store"))
    receipts = deliver_batched(reqs, store, batch_size=37)
    receipts.write.parquet(str(tmp_path / "receipts"))
    got = spark.read.parquet(str(tmp_path / "receipts")).collect()
    n_distinct = reqs.select("seq").distinct().count()
    assert sum(r["n_requests"] for r in got) == n_distinct
    assert all(1 <= r["n_requests"] <= 37 for r in got)
    assert len({r["batch_id"] for r in got}) == len(got)
    delivered = []
    for f in glob.glob(os.path.join(str(tmp_path / "store"), "*.parquet")):
        delivered.extend(pq.read_table(f).column("seq").to_pylist())
    assert sorted(delivered) == sorted(set(delivered))
    assert len(delivered) == n_distinct


def test_batched_delivery_skips_empty_partitions(spark, tmp_path):
    reqs = spark.createDataFrame([], REQ_SCHEMA).repartition(4)
    receipts = deliver_batched(reqs, ParquetFolderStore(str(tmp_path / "none")), 10)
    assert receipts.count() == 0
    assert not os.path.exists(tmp_path / "none")
    assert reqs.where(F.col("seq").isNull()).count() == 0
