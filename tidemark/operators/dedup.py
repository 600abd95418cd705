"""Keeping one version per key within a raw batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.collection import key_text, row_hash


def dedup_latest(
    batch: DataFrame, order_by: str = "updateTime", tiebreak: str | None = "captured_at", key: str = "_id"
) -> DataFrame:
    """The version with the greatest `order_by` per non-null key; null ranks below any value.

    Equal ordering values fall to the greatest `tiebreak`, then to a hash of the whole row, so
    the pick among distinct tied rows is the same on every run. Exact repeated rows are equal
    in every column, so whichever copy wins, the result is the same. `row_number() = 1` is
    planned with a partial group limit before the shuffle, so duplicates and hot keys are
    cut down on the map side.
    """
    k = key_text(batch, key)
    order = [F.col(order_by).desc_nulls_last()]
    if tiebreak and tiebreak in batch.columns:
        order.append(F.col(tiebreak).desc_nulls_last())
    order.append(row_hash(batch).desc())
    w = Window.partitionBy(k).orderBy(*order)
    return (
        batch.where(k.isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
