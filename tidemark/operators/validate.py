"""Checking raw versions before a sync.

Rules, in report order: `null_key` (no oid), `bad_key` (oid not 24 lower-case hex digits),
`null_update_time` (a non-delete version without a change time), `future_update_time`
(change time later than the capture) and `replayed` (the identical row captured more than
once). Identical rows are counted by one aggregation over all columns; partial aggregation
folds replays on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OID_RE = r"\A[0-9a-f]{24}\z"
RULES = ("null_key", "bad_key", "null_update_time", "future_update_time", "replayed")


def _key_faults(oid, op, update_time, captured_at):
    return [
        F.when(oid.isNull(), F.lit("null_key")),
        F.when(oid.isNotNull() & ~oid.rlike(OID_RE), F.lit("bad_key")),
        F.when((op != F.lit("d")) & update_time.isNull(), F.lit("null_update_time")),
        F.when(update_time > captured_at, F.lit("future_update_time")),
    ]


def counted_rows(versions: DataFrame) -> DataFrame:
    """Distinct rows with how often each occurs."""
    return versions.groupBy(*versions.columns).agg(F.count(F.lit(1)).alias("copies"))


def validate_versions(versions: DataFrame) -> DataFrame:
    """One row per distinct input row that breaks a rule: oid, captured_at, op, reasons, copies."""
    rows = counted_rows(versions)
    oid = F.col("_id").getField("oid")
    checks = _key_faults(oid, F.col("op"), F.col("updateTime"), F.col("captured_at"))
    checks.append(F.when(F.col("copies") > 1, F.lit("replayed")))
    report = rows.select(
        oid.alias("oid"),
        "captured_at",
        "op",
        F.array_compact(F.array(*checks)).alias("reasons"),
        "copies",
    )
    return report.where(F.size("reasons") > 0)


def clean_batch(versions: DataFrame) -> DataFrame:
    """One copy of each row without key or time faults; replays collapse to one row."""
    oid = F.col("_id").getField("oid")
    faults = _key_faults(oid, F.col("op"), F.col("updateTime"), F.col("captured_at"))
    ok = F.size(F.array_compact(F.array(*faults))) == 0
    return versions.where(ok).dropDuplicates()
