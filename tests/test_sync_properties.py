"""Property: without deletes or late rows, a full sync followed by increments leaves the
same table as one full sync at the last cutoff (lineage aside), with keys unique."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from tidemark.plans import sync
from tidemark.plans.store import KeyedStore
from tidemark.sources.collection import collection_at
from tidemark.spec import TableSpec

SPEC = TableSpec(
    spec_name="made_up",
    db_name="propdb",
    table_name="made_up",
    is_partition=True,
    partition_by="createTime",
    increment_by="updateTime",
    table_columns=("createTime", "name", "updateTime"),
    time_columns=("createTime", "updateTime"),
)
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CUTOFFS = [START + dt.timedelta(days=d) for d in (10, 20, 30)]
SCHEMA = "_id struct<oid:string>, createTime timestamp, updateTime timestamp, name string, op string, captured_at timestamp"

# Made-up writes: (key number, day offset, minute, created month offset, name).
writes = st.lists(
    st.tuples(
        st.integers(0, 6), st.integers(0, 29), st.integers(0, 1439), st.integers(-2, 0),
        st.sampled_from(["a", "b", " c ", "é", ""]),
    ),
    min_size=1,
    max_size=25,
)


CREATED = {-2: dt.datetime(2023, 11, 5), -1: dt.datetime(2023, 12, 5), 0: dt.datetime(2024, 1, 5)}


def versions_of(spark, rows):
    """Versions whose change time equals their capture time, so no row is ever late."""
    out, seen, keys = [], set(), set()
    for key, day, minute, month, name in sorted(rows, key=lambda r: (r[1], r[2])):
        at = START + dt.timedelta(days=day, minutes=minute)
        if (key, at) in seen:
            continue
        seen.add((key, at))
        op = "u" if key in keys else "i"
        keys.add(key)
        created = CREATED[month].replace(tzinfo=dt.timezone.utc)
        out.append(((f"{key:024x}",), created, at, name, op, at))
    return spark.createDataFrame(out, SCHEMA)


def table_rows(spark, store):
    """Rows of a store's current table without commit ids; empty when nothing was written."""
    if not store.has_current():
        return Counter()
    return spark_rows(store.current().drop("_commit_time"))[1]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(writes)
def test_full_then_increments_equals_last_full(spark, tmp_path_factory, rows):
    versions = versions_of(spark, rows)
    base = tmp_path_factory.mktemp("prop")
    stepwise = KeyedStore(spark, str(base / "stepwise"), SPEC)
    for i, cutoff in enumerate(CUTOFFS):
        docs = collection_at(versions, cutoff)
        commit = cutoff.strftime("%Y%m%d%H%M%S")
        if i == 0:
            sync.sync_full(stepwise, docs, cutoff, commit)
        else:
            sync.sync_incremental(stepwise, docs, cutoff, commit)
    once = KeyedStore(spark, str(base / "once"), SPEC)
    sync.sync_full(once, collection_at(versions, CUTOFFS[-1]), CUTOFFS[-1], "20240131000000")

    got = table_rows(spark, stepwise)
    assert got == table_rows(spark, once)
    assert sum(got.values()) == len({k for k, *_ in rows})
    keys = [row[2] for row in got.elements()]
    assert len(keys) == len(set(keys))
