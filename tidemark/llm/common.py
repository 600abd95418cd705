"""What the text operations share: intermediate tables, and words as bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace

# A run of characters other than the ASCII white space: space, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of a lower-cased text as they count for comparing wordings: ASCII letters and digits
# and every byte of a non-ASCII character stay, the rest separates words.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """`rows` written once as Parquet under the session's shared checkpoint folder and read
    back. Later steps then survive lost executors without repeating the work, and know the
    table's real size, so that Spark broadcasts it only where it is small."""
    path = new_workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of a stored table `rows` with `table`, which has one row per key.

    A key that holds more than a thousandth of the rows would keep one task busy. There are
    fewer than a thousand such keys, so their rows of `table` are sent to every task instead."""
    least = rows.count() / 1000
    often = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > least).select(key)
    sent = F.broadcast(stored(table.join(F.broadcast(often), key), "frequent-keys"))
    others = rows.join(sent.select(key), key, "left_anti").join(table, key)
    return rows.join(sent, key).unionByName(others)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text without case and ASCII punctuation, for comparing wordings."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()
