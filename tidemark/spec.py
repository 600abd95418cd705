"""Replication specs and job-argument parsing.

A spec names the collection to copy, how its keyed table is laid out (partitioned by the
month of one time column or not), which column orders versions and selects increments,
which columns to keep, which are stored as time text, and in which zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

COMMIT_ID_RE = re.compile(r"\d{14}")


@dataclass(frozen=True)
class TableSpec:
    spec_name: str
    db_name: str
    table_name: str
    is_partition: bool = False
    partition_by: str = "createTime"
    increment_by: str = "updateTime"
    table_columns: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    zone: str = "UTC"
    key_column: str = "_id"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def catalog_db(self) -> str:
        return f"mon_{self.db_name}"

    @property
    def catalog_name(self) -> str:
        return f"{self.catalog_db}.{self.table_name}"


def spec_from_row(row) -> TableSpec:
    d = row.asDict()
    return TableSpec(
        spec_name=d["spec_name"],
        db_name=d["db_name"],
        table_name=d["table_name"],
        is_partition=bool(d["is_partition"]),
        partition_by=d["partition_by"],
        increment_by=d["increment_by"],
        table_columns=tuple(d["table_columns"] or ()),
        time_columns=tuple(d["time_columns"] or ()),
        zone=d["zone"] or "UTC",
        key_column=d["key_column"] or "_id",
    )


# Most specs a specs table may hold; it lists replicated collections, not data.
MAX_SPECS = 10_000


def load_specs(specs: DataFrame) -> dict[str, TableSpec]:
    """All specs of a specs table, by spec name. The table lists collections, so it is
    small; a table over `MAX_SPECS` rows is refused rather than pulled to the driver."""
    rows = specs.limit(MAX_SPECS + 1).collect()
    if len(rows) > MAX_SPECS:
        raise ValueError(f"more than {MAX_SPECS} replication specs")
    return {r["spec_name"]: spec_from_row(r) for r in rows}


def load_spec(specs: DataFrame, spec_name: str) -> TableSpec:
    rows = specs.where(specs["spec_name"] == spec_name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"unknown replication spec: {spec_name!r}")
    return spec_from_row(rows[0])


def instant(text: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from `yyyy-MM-dd[ HH:mm:ss[.SSS]]` text or a datetime."""
    if isinstance(text, datetime):
        return text if text.tzinfo else text.replace(tzinfo=timezone.utc)
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a time: {text!r}")


def collected_instant(value: datetime | None) -> datetime | None:
    """An aware UTC datetime from a timestamp collected from Spark.

    Spark hands timestamps to Python as naive datetimes in the Python process's local zone;
    attaching that zone and converting gives the instant whatever the machine's zone is.
    """
    if value is None:
        return None
    if value.tzinfo is None:
        return value.astimezone(timezone.utc)
    return value.astimezone(timezone.utc)


def parse_day_arg(day: str) -> date:
    """Date of a `yyyyMMdd` job argument; an impossible date raises instead of rolling over."""
    if not re.fullmatch(r"\d{8}", day or ""):
        raise ValueError(f"day must be yyyyMMdd: {day!r}")
    try:
        return datetime.strptime(day, "%Y%m%d").date()
    except ValueError as e:
        raise ValueError(f"not a calendar day: {day!r}") from e


def next_day(d: date) -> date:
    return d + timedelta(days=1)


def check_commit_id(commit: str) -> str:
    if not COMMIT_ID_RE.fullmatch(commit or ""):
        raise ValueError(f"commit id must be 14 digits yyyyMMddHHmmss: {commit!r}")
    return commit


def commit_id_of(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")
