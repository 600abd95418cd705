"""Hot groups: a key holding a third of all versions, and a package shared by a third of all
documents, are cut down before the shuffle and still give exact results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import mutations as mu
from tidemark.sources.collection import collection_at


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_limited_before_the_shuffle(spark):
    # Made-up capture: key 0 holds a third of all versions.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    n = 30000
    ids = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id"),
    )
    versions = ids.select(
        F.struct(F.format_string("%024x", "k").alias("oid")).alias("_id"),
        (F.lit(start) + F.make_interval(secs=F.col("id").cast("int"))).alias("updateTime"),
        F.col("id").cast("string").alias("name"),
        F.lit("u").alias("op"),
        (F.lit(start) + F.make_interval(secs=F.col("id").cast("int"))).alias("captured_at"),
    ).repartition(8)
    docs = collection_at(versions, start + dt.timedelta(days=1))
    plan = executed(docs)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert docs.count() == n - n // 3 + 1
    hot = docs.where(F.col("_id.oid") == f"{0:024x}").first()
    assert hot["name"] == str(((n - 1) // 3) * 3)


def test_hot_package_delete_one_ranks_before_the_shuffle(spark):
    # Made-up collection: a third of the documents share one package.
    docs = spark.range(3000).select(
        F.format_string("d%05d", "id").alias("_id"),
        F.when(F.col("id") % 3 == 0, F.lit("com.hot")).otherwise(F.format_string("p%d", "id")).alias("appPackageName"),
    ).repartition(8)
    reqs = spark.createDataFrame(
        [(i, "delete_one", None, "com.hot") for i in range(1, 6)] + [(9, "delete_one", None, "p1")],
        "seq bigint, op string, match_id string, match_package string",
    )
    picks = mu.delete_one_picks(docs, reqs)
    plan = executed(picks)
    assert "WindowGroupLimit" in plan
    assert sorted(r["_id"] for r in picks.collect()) == ["d00000", "d00001", "d00003", "d00006", "d00009", "d00012"]


def test_many_deletes_of_one_package_are_ranked_in_parts(spark):
    # Made-up collection: every document has the same package.
    docs = spark.range(6000).select(F.format_string("d%05d", "id").alias("_id"), F.lit("com.hot").alias("appPackageName")).repartition(8)
    reqs = spark.range(1500).select(
        F.col("id").alias("seq"), F.lit("delete_one").alias("op"), F.lit(None).cast("string").alias("match_id"), F.lit("com.hot").alias("match_package")
    )
    picks = mu.delete_one_picks(docs, reqs)
    assert "_part" in executed(picks)
    assert sorted(r["_id"] for r in picks.collect()) == [f"d{i:05d}" for i in range(1500)]
