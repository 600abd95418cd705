"""Joining instants to the time ranges that cover them, without comparing every pair.

A range is cut into bins of one day, or of a longer time where it would have too many; an instant
lies in one bin of each length. Rows that share a bin are compared exactly. The join so has equal
keys: Spark can broadcast the ranges if they are few, or shuffle both sides by bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bin lengths in days; the last one stands for all of time and holds open ranges.
BIN_DAYS = (1, 32, 1024, None)
# A range is cut into bins of the shortest length that gives it no more than so many.
MOST_BINS = 40

_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def bin_of(time: Column, days: int | None) -> Column:
    return F.lit(0).cast("long") if days is None else F.floor(F.unix_micros(time) / F.lit(days * _DAY_MICROS))


def covering_ranges(rows: DataFrame, time: str, ranges: DataFrame, begin: str, end: str) -> DataFrame:
    """Each of `rows` with each of `ranges` whose `begin` and `end`, both inclusive, enclose its
    `time`. A null `begin` sets no lower bound; rows without a time and ranges without an end
    match nothing. The columns of both must differ in name."""
    level = F.lit(len(BIN_DAYS) - 1)
    for at, days in reversed(list(enumerate(BIN_DAYS[:-1]))):
        level = F.when(bin_of(F.col(end), days) - bin_of(F.col(begin), days) < MOST_BINS, at).otherwise(level)
    levelled = ranges.withColumn("_level", level)
    used = sorted(r[0] for r in levelled.select("_level").distinct().collect())
    if not used:
        used = [0]
    first, last = (F.coalesce(*(F.when(F.col("_level") == at, bin_of(F.col(c), BIN_DAYS[at])) for at in used)) for c in (begin, end))
    binned = levelled.where(F.col(end).isNotNull()).withColumn("_bin", F.explode(F.sequence(first, last)))
    bins = F.array(*(F.struct(F.lit(at).alias("_level"), bin_of(F.col(time), BIN_DAYS[at]).alias("_bin")) for at in used))
    points = rows.where(F.col(time).isNotNull()).select("*", F.inline(bins))
    inside = (F.col(begin).isNull() | (F.col(begin) <= F.col(time))) & (F.col(time) <= F.col(end))
    return points.join(binned, ["_level", "_bin"]).where(inside).drop("_level", "_bin")


def with_next_time(rows: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """`rows` with `name`, the smallest later `time` among rows of the same key, or null.

    The times of one key are compared day by day, so that one with very many is spread over
    tasks; the last time of a day is followed by the first of the key's next day."""
    times = rows.select(key, time).distinct().withColumn("_day", bin_of(F.col(time), 1))
    days = times.groupBy(key, "_day").agg(F.min(time).alias("_first"))
    following = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next_day"))
    within = times.withColumn(name, F.lead(time).over(Window.partitionBy(key, "_day").orderBy(time)))
    known = within.join(following, [key, "_day"]).select(key, time, F.coalesce(name, "_next_day").alias(name))
    return rows.join(known, [key, time], "left")
