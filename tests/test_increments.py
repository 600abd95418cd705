"""Scans of what changed compare only the versions of documents that can have changed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.plans import increments
from tidemark.sources.collection import collection_at, in_closed_range

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
CUTOFF = START + timedelta(days=40)


def day(n: float | None) -> datetime | None:
    return None if n is None else START + timedelta(days=n)


@pytest.fixture(scope="module")
def in_range(spark):
    return in_closed_range("updateTime", day(10), day(12))


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions: (key, change day, operation, capture day)."""
    rows = [
        ("in", 1, "i", 1), ("in", 11, "u", 11),
        ("moved-on", 11, "i", 11), ("moved-on", 20, "u", 20),
        ("backdated", 30, "i", 5), ("backdated", 10, "u", 31),
        ("deleted", 11, "i", 11), ("deleted", None, "d", 13),
        ("after-cutoff", 3, "i", 3), ("after-cutoff", 11, "u", 50),
        ("cut-back", 11, "i", 11), ("cut-back", 45, "u", 45),
        ("null-time", None, "i", 11), (None, 11, "i", 11),
        *[("out", 2, "u", 2)] * 3,
    ]
    data = [(k, day(u), op, day(c)) for k, u, op, c in rows]
    return spark.createDataFrame(data, "_id string, updateTime timestamp, op string, captured_at timestamp")


def keys(df) -> list[str]:
    return sorted(r["_id"] for r in df.select("_id").collect())


def test_only_candidates_are_compared(versions, in_range):
    left = increments.candidate_versions(versions, CUTOFF, in_range)
    assert set(keys(left)) == {"in", "moved-on", "backdated", "deleted", "cut-back"}
    assert left.where(F.col("_id") == "moved-on").count() == 2


@pytest.mark.parametrize("limit", [increments.BROADCAST_LIMIT_BYTES, 0])
def test_same_documents_as_comparing_all(versions, in_range, monkeypatch, limit):
    monkeypatch.setattr(increments, "BROADCAST_LIMIT_BYTES", limit)
    got = keys(increments.changed_documents(versions, CUTOFF, in_range))
    assert got == keys(collection_at(versions, CUTOFF).where(in_range)) == ["backdated", "cut-back", "in"]


def test_no_versions_at_all(versions, in_range):
    assert keys(increments.changed_documents(versions.limit(0), CUTOFF, in_range)) == []
