"""Reading captured document versions as a collection, and the source-side scans.

A versions table holds one row per captured write of a document: the document's fields plus
`op` (i, u or d) and `captured_at`. The collection at an instant T is, for each document key,
the version with the greatest `captured_at` at or before T, unless that version is a hard
delete. Exact replays of a capture collapse naturally because a key keeps one row.

The latest-per-key step is a `row_number() = 1` window, which Spark plans as a partial
group limit before the shuffle and a final one after it, so a hot key is cut to one row per
input partition before it is exchanged.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.timefmt import day_begin, parse_stored_text
from tidemark.spec import instant

CAPTURE_COLUMNS = ("op", "captured_at")


def key_text(df: DataFrame, key: str = "_id") -> Column:
    """The key as text: the `oid` field of an object-id struct, or the value itself."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, StructType) and "oid" in dtype.fieldNames():
        return F.col(key).getField("oid")
    return F.col(key).cast("string")


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column, the last tie-break between distinct versions that share
    a capture instant, so repeated runs pick the same one. Exact copies hash alike and are
    interchangeable anyway."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def latest_versions(versions: DataFrame, cutoff: datetime | str | None = None, key: str = "_id") -> DataFrame:
    """The newest captured version of each non-null key at or before `cutoff`, deletes included."""
    k = key_text(versions, key)
    v = versions.where(k.isNotNull())
    if cutoff is not None:
        v = v.where(F.col("captured_at") <= F.lit(instant(cutoff)))
    order = [F.col("captured_at").desc()]
    if "updateTime" in versions.columns:
        order.append(F.col("updateTime").desc_nulls_last())
    order.append(row_hash(versions).desc())
    w = Window.partitionBy(k).orderBy(*order)
    return v.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def collection_at(
    versions: DataFrame, cutoff: datetime | str, key: str = "_id", columns: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Documents of the collection as it stood at `cutoff`, with capture columns kept.

    `columns` names the document fields a job needs; the versions are cut to those (plus the
    key, `updateTime` and the capture columns) before the latest-per-key step, so the scan
    reads only them. Versions tied on capture and change time are then told apart by the
    kept fields alone, which is enough: tied versions that agree on every kept field give
    the same rows whichever wins.
    """
    if columns is not None:
        extra = [c for c in ("updateTime", *CAPTURE_COLUMNS) if c in versions.columns]
        keep = list(dict.fromkeys([key, *columns, *extra]))
        versions = versions.select(*keep)
    return latest_versions(versions, cutoff, key).where(F.col("op") != F.lit("d"))


def document_fields(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in CAPTURE_COLUMNS]


def scan_collection(versions: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Every document and every field of the collection at `cutoff`."""
    docs = collection_at(versions, cutoff)
    return docs.select(*document_fields(docs))


def scan_projected(docs: DataFrame, columns: list[str] | tuple[str, ...], key: str = "_id") -> DataFrame:
    """The key plus the listed columns in list order; an empty list keeps every field."""
    if not columns:
        return docs.select(*document_fields(docs))
    cols = [key] + [c for c in columns if c != key]
    return docs.select(*cols)


def in_closed_range(col: str, begin: datetime | str, end: datetime | str) -> Column:
    """`begin <= col <= end` on instants; a null value is in no range."""
    return F.col(col).between(F.lit(instant(begin)), F.lit(instant(end)))


def in_day(col: str, day: date, zone: str = "UTC") -> Column:
    """Half-open `[day 00:00 local, next day 00:00 local)`, so late sub-millisecond values count."""
    d = F.lit(day)
    return (F.col(col) >= day_begin(d, zone)) & (F.col(col) < day_begin(F.date_add(d, 1), zone))


def in_day_slice(col: str, day: date, start: str, end: str, zone: str = "UTC") -> Column:
    """Inclusive time-of-day slice `[start, end]` (`HH:mm:ss.SSS`) of one local day."""
    lo = F.lit(f"{day.isoformat()} {start}")
    hi = F.lit(f"{day.isoformat()} {end}")
    return F.col(col).between(parse_stored_text(lo, zone), parse_stored_text(hi, zone))
