"""Stored rows whose time texts are read back: as documents again, or for another zone.

A text that is no real time in the stored form is never guessed at. `unreadable_times` lists them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import month_key, parse_stored_text, stored_text
from tidemark.operators.normalize import DEFAULT_PARTITION_PATH, LINEAGE_COLUMNS
from tidemark.spec import TableSpec


def time_columns(rows: DataFrame, spec: TableSpec) -> list[str]:
    return [c for c in spec.time_columns if c in rows.columns]


def unreadable_times(rows: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """(keep..., field, text) for every time text of `rows` that is no real time."""
    texts = [
        rows.where(F.col(c).isNotNull() & parse_stored_text(c, spec.zone).isNull()).select(*keep, F.lit(c).alias("field"), F.col(c).alias("text"))
        for c in time_columns(rows, spec)
    ]
    return reduce(DataFrame.unionByName, texts) if texts else rows.limit(0).select(*keep, F.lit("").alias("field"), F.lit("").alias("text"))


def as_documents(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a keyed table as documents of its source: the key as an object id, times as
    instants (null where unreadable), without lineage and month."""
    times = time_columns(rows, spec)

    def document_field(name: str):
        if name == spec.key_column:
            return F.struct(F.col(name).alias("oid")).alias(name)
        return parse_stored_text(name, spec.zone).alias(name) if name in times else F.col(name)

    return rows.select(*(document_field(c) for c in rows.columns if c not in (*LINEAGE_COLUMNS, "dt")))


def in_zone(rows: DataFrame, spec: TableSpec, zone: str) -> DataFrame:
    """Stored rows of `spec` as if its times had been kept in `zone`. Unreadable texts stay, and
    with them the month that was cut from one.

    Each text is read once, as a column of its own that text and month are then made from."""
    instants = {c: f"_{c}_at" for c in time_columns(rows, spec)}
    read = rows.withColumns({at: parse_stored_text(c, spec.zone) for c, at in instants.items()}) if instants else rows
    changed = {c: F.coalesce(stored_text(at, zone), F.col(c)) for c, at in instants.items()}
    if "dt" in rows.columns and spec.partition_by in instants:
        month = F.coalesce(month_key(instants[spec.partition_by], zone), F.col("dt"))
        changed["dt"] = F.when(F.col(spec.partition_by).isNotNull(), month)
    moved = read.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in rows.columns))
    if "dt" in changed and "_partition_path" in rows.columns:
        return moved.withColumn("_partition_path", F.coalesce("dt", F.lit(DEFAULT_PARTITION_PATH)))
    return moved
