"""Dispatch by spec name and mode: every listed spec gets a run and a report row, and unknown
specs or modes are errors, never empty results."""

from __future__ import annotations

import pytest

from tidemark.jobs.syncs import sync_entry_point
from tidemark.spec import parse_day_arg


def test_full_sync_for_every_spec(spark, small):
    rows = {r["spec_name"]: r for r in sync_entry_point(spark, small).collect()}
    assert set(rows) == {"user_contact", "app_summary", "app_summary_cn"}
    assert rows["app_summary"]["rows_written"] == rows["app_summary_cn"]["rows_written"]
    assert all(r["commit_time"] == "20240701000000" for r in rows.values())


def test_unknown_mode_and_spec_raise(spark, small):
    with pytest.raises(ValueError, match="unknown mode"):
        sync_entry_point(spark, small, mode="3")
    with pytest.raises(KeyError, match="unknown replication specs"):
        sync_entry_point(spark, small, spec_names=("no_such_spec",))


def test_invalid_day_argument_raises():
    with pytest.raises(ValueError):
        parse_day_arg("20240230")
    with pytest.raises(ValueError):
        parse_day_arg("2024-02-01")
    assert parse_day_arg("20240229").day == 29
