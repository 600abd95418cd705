"""Bulk mutation requests applied to a keyed document collection, as joins and aggregations.

A request table holds one row per request (`seq` orders them; rows sharing a `seq` are copies
of one request) with `op` one of insert, update_one, replace_one, delete_one, delete_many, the
match values `match_id` (on the key) and `match_package` (on `appPackageName`), the new
document's key `doc_id`, new field values, `set_fields` (fields an update sets) and `upsert`.

Each function applies one kind of request to the collection as it stood before the call, so
requests never see each other's effects except where stated, and returns a new DataFrame.

Scale notes. Requests are bounded by what callers issue, the collection by the data. Every
step that touches the collection either semi-joins it against the (small, runtime-measured)
request side or aggregates it with partial aggregation, so a value shared by a third of all
documents, such as a very common package name, is folded before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Document fields a request can set; the key and the class tag are not among them.
MUTABLE_FIELDS = ("appName", "createTime", "updateTime", "type", "source", "appPackageName")
PACKAGE = "appPackageName"


def distinct_requests(requests: DataFrame, op: str | None = None) -> DataFrame:
    """One row per request (`seq`), optionally of one kind. Copies are identical, so the
    aggregation keeps any of them; it is partial before the shuffle."""
    reqs = requests if op is None else requests.where(F.col("op") == F.lit(op))
    return reqs.dropDuplicates(["seq"])


def _new_document(reqs: DataFrame, key_col: Column, key: str, fields) -> DataFrame:
    return reqs.select(
        key_col.alias(key), *[F.col(f) for f in fields], F.lit(None).cast("string").alias("_class")
    )


def _keys_present(target: DataFrame, key: str, probe: DataFrame, probe_col: str) -> DataFrame:
    """Distinct probe values that are keys of the target, as one column `probe_col`.

    The collection is semi-joined with the distinct probe values, so only the small side can
    be broadcast and the collection is never shuffled for a lookup of a few keys.
    """
    wanted = probe.select(probe_col).where(F.col(probe_col).isNotNull()).distinct()
    hits = target.select(F.col(key).alias(probe_col)).join(wanted, probe_col, "left_semi")
    return hits.select(probe_col, F.lit(True).alias(f"_{probe_col}_hit"))


def insert_checked(target: DataFrame, requests: DataFrame, key: str = "_id", fields=MUTABLE_FIELDS):
    """Insert requests split into accepted documents and rejected requests.

    A request is rejected with a reason when its `doc_id` is null ('null_doc_id'), already a
    key ('key_exists') or the `doc_id` of another request ('repeated_doc_id').
    """
    reqs = distinct_requests(requests, "insert")
    uses = reqs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_uses"))
    exists = _keys_present(target, key, reqs, "doc_id")
    checked = reqs.join(uses, "doc_id", "left").join(exists, "doc_id", "left")
    reason = (
        F.when(F.col("doc_id").isNull(), F.lit("null_doc_id"))
        .when(F.col("_doc_id_hit"), F.lit("key_exists"))
        .when(F.col("_uses") > 1, F.lit("repeated_doc_id"))
    )
    checked = checked.withColumn("reason", reason)
    accepted = _new_document(checked.where(F.col("reason").isNull()), F.col("doc_id"), key, fields)
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "doc_id", "reason")
    return accepted, rejected


def bulk_insert(target: DataFrame, requests: DataFrame, key: str = "_id", fields=MUTABLE_FIELDS) -> DataFrame:
    """The collection plus every accepted insert; rejected requests add nothing."""
    accepted, _ = insert_checked(target, requests, key, fields)
    return target.unionByName(accepted)


def resolve_one(target: DataFrame, reqs: DataFrame, key: str = "_id") -> DataFrame:
    """Each request with `_target`, the one document it acts on, or null when none matches.

    A request with a `match_id` matches that key; otherwise one with a `match_package` matches
    the documents of that package and picks the smallest key. Per package only the minimum is
    needed, so the collection is cut to the requested packages by a semi-join and reduced by
    a partial `min` aggregation before the shuffle, however many documents share a package.
    """
    by_id = _keys_present(target, key, reqs, "match_id")
    pkg_reqs = reqs.where(F.col("match_id").isNull())
    pkgs = pkg_reqs.select(F.col("match_package").alias(PACKAGE)).where(F.col(PACKAGE).isNotNull()).distinct()
    smallest = (
        target.select(key, PACKAGE)
        .join(pkgs, PACKAGE, "left_semi")
        .groupBy(PACKAGE)
        .agg(F.min(key).alias("_pkg_pick"))
        .withColumnRenamed(PACKAGE, "match_package")
    )
    resolved = reqs.join(by_id, "match_id", "left").join(smallest, "match_package", "left")
    target_key = F.when(
        F.col("match_id").isNotNull(), F.when(F.col("_match_id_hit"), F.col("match_id"))
    ).otherwise(F.col("_pkg_pick"))
    return resolved.withColumn("_target", target_key).drop("_match_id_hit", "_pkg_pick")


def bulk_update_one(target: DataFrame, requests: DataFrame, key: str = "_id", fields=MUTABLE_FIELDS) -> DataFrame:
    """Set the listed fields on at most one matching document per request.

    Requests on the same document apply in ascending `seq`, so per field the value of the
    highest-`seq` request that lists it wins; a listed field with a null value sets null.
    The per-document fold is one aggregation with `max_by` over a one-field struct (so a
    value set to null differs from a field left alone), partial before the shuffle.
    """
    reqs = resolve_one(target, distinct_requests(requests, "update_one"), key)
    hits = reqs.where(F.col("_target").isNotNull())
    sets = [
        F.max_by(
            F.struct(F.col(f).alias("v")),
            F.when(F.array_contains(F.col("set_fields"), F.lit(f)), F.col("seq")),
        ).alias(f"_set_{f}")
        for f in fields
    ]
    updates = hits.groupBy(F.col("_target").alias(key)).agg(*sets)
    joined = target.join(updates, key, "left")
    out = [
        F.when(F.col(f"_set_{f}").isNotNull(), F.col(f"_set_{f}.v")).otherwise(F.col(f)).alias(f)
        if f in fields
        else F.col(f)
        for f in target.columns
    ]
    return joined.select(*out)


def bulk_replace_one(target: DataFrame, requests: DataFrame, key: str = "_id", fields=MUTABLE_FIELDS) -> DataFrame:
    """Replace a document matched by `match_id` whole (keeping its key, `_class` null), or
    with no match and `upsert` true, insert a document keyed `doc_id`. Several requests for
    one key: the highest `seq` wins."""
    reqs = distinct_requests(requests, "replace_one")
    hit = _keys_present(target, key, reqs, "match_id")
    resolved = reqs.join(hit, "match_id", "left").withColumn(
        "_target",
        F.when(F.col("_match_id_hit"), F.col("match_id")).when(
            F.coalesce(F.col("upsert"), F.lit(False)) & F.col("doc_id").isNotNull(), F.col("doc_id")
        ),
    )
    w = Window.partitionBy("_target").orderBy(F.col("seq").desc())
    winners = (
        resolved.where(F.col("_target").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
    )
    docs = _new_document(winners, F.col("_target"), key, fields)
    return target.join(docs.select(key), key, "left_anti").unionByName(docs)


def smallest_of_packages(docs: DataFrame, counts: DataFrame, key: str = "_id") -> DataFrame:
    """For each package of `counts` (the package and a number `_r`), its `_r` documents with
    the smallest keys.

    Parts of a package are ranked first and what they leave is ranked again, so no task ranks
    all documents of a package that a third of them share. The largest `_r` is a literal bound
    of the ranks; up to 1,000 Spark applies it before the shuffle too.
    """
    most = counts.agg(F.max("_r")).first()[0] or 0
    left = docs.join(counts, PACKAGE).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(64)))
    for groups in ([PACKAGE, "_part"], [PACKAGE]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(key))
        left = left.withColumn("_rank", rank).where((F.col("_rank") <= int(most)) & (F.col("_rank") <= F.col("_r"))).drop("_rank")
    return left.select(*docs.columns)


def delete_one_picks(target: DataFrame, requests: DataFrame, key: str = "_id") -> DataFrame:
    """Keys removed by delete-one requests, judged on the collection before the call.

    For each match value used by r distinct requests, the r matching documents with the
    smallest keys go. A key match has at most one document.
    """
    reqs = distinct_requests(requests, "delete_one")
    by_id = _keys_present(target, key, reqs, "match_id").select(F.col("match_id").alias(key))
    counts = (
        reqs.where(F.col("match_id").isNull() & F.col("match_package").isNotNull())
        .groupBy(F.col("match_package").alias(PACKAGE))
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    return by_id.unionByName(smallest_of_packages(target.select(key, PACKAGE), counts, key).select(key)).distinct()


def bulk_delete_one(target: DataFrame, requests: DataFrame, key: str = "_id") -> DataFrame:
    """The collection without the documents picked by delete-one requests."""
    return target.join(delete_one_picks(target, requests, key), key, "left_anti").select(*target.columns)


def bulk_delete_many(target: DataFrame, requests: DataFrame) -> DataFrame:
    """The collection without every document whose package equals a request's
    `match_package` exactly; a null on either side matches nothing."""
    pkgs = (
        distinct_requests(requests, "delete_many")
        .select(F.col("match_package").alias(PACKAGE))
        .where(F.col(PACKAGE).isNotNull())
        .distinct()
    )
    return target.join(pkgs, PACKAGE, "left_anti").select(*target.columns)
