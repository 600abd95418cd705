"""Each ready-made job against an independent DuckDB statement of its result.

The statements live beside the jobs (`tidemark/jobs/sql/<job>.sql`). On the regular tables
the rows must match exactly. On the odd tables, where distinct versions of a key can share
a capture instant and any one of them may win, the row count and the key set must match.
"""

from __future__ import annotations

import duckdb
import pytest

from compare import PROJECT_TABLES, assert_same, canon
from tidemark.jobs import job, result_sql, result_sql_names

# Replication runs write several tables and take tens of seconds; they are checked on the
# smallest scale only.
SLOW = {
    "backfill_day_range", "sync_run_series_contacts", "reconcile_with_source", "upsert_move_partition",
    "sync_incremental_contacts", "sync_day_contacts", "sync_empty_increment", "recover_interrupted_run",
    "expire_history", "sync_entry_point", "register_catalog_table", "sync_incremental_apps",
    "skip_empty_batch", "write_overwrite_partitioned", "sync_incremental", "sync_day", "sync_full",
}
NAMES = result_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_small(spark, small, name):
    assert_same(job(name)(spark, small), small, result_sql(name))


def _key_columns(columns: list[str]) -> list[str]:
    for key in ("_id", "_record_key", "oid", "day", "day_key", "table_name", "dt", "line_id", "batch_id"):
        if key in columns:
            return [key]
    return list(columns)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_same_keys_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    keys = _key_columns(df.columns)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    sql = result_sql(name)
    cols = ", ".join(f'"{k}"' for k in keys)
    expected = sorted((canon(tuple(r)) for r in con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()), key=repr)
    got = sorted((canon(tuple(r)) for r in df.select(*keys).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


ZONE_SENSITIVE = ["scan_day", "format_iso_zoned", "day_bounds_utc", "normalize_documents", "parse_timestamps",
                  "high_water_mark", "parse_document_dump"]
