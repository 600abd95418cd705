"""The key lookup: exact, one row per distinct key."""

from __future__ import annotations

from tidemark.operators.merge import known_keys


def test_lookup_on_made_up_keys(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, n int")
    probes = spark.createDataFrame([("a",), ("a",), ("A",), ("c",), (None,)], "p string")
    assert sorted(tuple(r) for r in known_keys(probes, "p", stored, "k").collect()) == [("A", False), ("a", True), ("c", False)]
