"""From captured writes to a table of states: what each document looked like, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.normalize import normalize_documents
from tidemark.spec import TableSpec


def document_states(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per state of a document in stored form, with `valid_from` and `valid_to` (null
    while it holds).

    Consecutive versions that agree in every stored column are one state. A hard delete ends
    a state and starts none. Exact repeats and distinct versions of one instant count once.
    The rows valid at an instant are the collection at that instant. All steps share one
    shuffle and one sort by key and capture time.
    """
    key = spec.key_column
    kept = versions.withColumnsRenamed({"op": "_op", "captured_at": "valid_from"})
    rows = normalize_documents(kept, spec, project=False).where(F.col(key).isNotNull())
    listed = spec.table_columns or [c for c in rows.columns if c not in ("_op", "valid_from", "dt")]
    data = [c for c in listed if c != key] + ["dt"] * spec.is_partition
    rows = rows.select(key, *data, "valid_from", F.coalesce(F.col("_op") == "d", F.lit(False)).alias("_gone"))

    by_time = Window.partitionBy(key).orderBy("valid_from")
    # Among versions of one instant the last in this order counts.
    by_version = Window.partitionBy(key).orderBy("valid_from", F.col(spec.increment_by).asc_nulls_first(), F.xxhash64("_gone", *data))
    following = F.lead("valid_from").over(by_version)
    single = rows.withColumn("_next", following).where("_next IS NULL OR _next > valid_from").drop("_next")
    state = F.struct("_gone", *data)
    changed = single.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    ended = changed.withColumn("valid_to", F.lead("valid_from").over(by_time))
    return ended.where("NOT _gone").select(key, *data, "valid_from", "valid_to")
