"""Replaying a mixed mutation log in sequence order, as independent Spark groups.

Applied one at a time, each request sees the collection left by the previous one, so in
general the log is sequential. Most requests, though, cannot affect each other: they name
different documents and different packages. The replay therefore:

1. Finds the documents a request can ever act on. Key-matched requests act on the key they
   name. A package-matched request acts on the smallest key currently in the package; since
   k such requests on a package pick at most k of its original documents, always the
   smallest of those no request names by key, only that prefix is needed. Every other
   document is untouched by the log except by a delete-many of its package, which removes
   it whenever it runs.
2. Links requests and those documents through the keys and packages they touch and labels
   the connected components by iterated min-label propagation (joins and aggregations,
   lineage cut by checkpoints until no label changes).
3. Hash-partitions the rows by component, sorts each partition by component, and replays
   the components one after another in `seq` order with `mapInPandas`; a task holds one
   component at a time, whose size is bounded by the requests that touch it, never by the
   collection.
4. Unions the replayed documents with the untouched ones.

One component holds every request that shares a key or package with another, so a log
whose requests all touch one package replays in one task; that is inherent in the order.
"""

from __future__ import annotations

import sys
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.mutations import MUTABLE_FIELDS, PACKAGE, distinct_requests, smallest_of_packages

# Code of this module runs inside Python tasks; pickle it by value so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PICKS_BY_PACKAGE = ("update_one", "delete_one")
SETS_PACKAGE_ALWAYS = ("insert", "replace_one")


def reachable_documents(target: DataFrame, reqs: DataFrame, key: str = "_id") -> DataFrame:
    """Documents the log can act on: those named by key, plus for each package matched by k
    package requests the k smallest documents of that package not named by key."""
    named = (
        reqs.select(F.explode(F.array("match_id", "doc_id")).alias(key)).where(F.col(key).isNotNull()).distinct()
    )
    by_key = target.join(named, key, "left_semi")
    counts = (
        reqs.where(F.col("op").isin(*PICKS_BY_PACKAGE) & F.col("match_id").isNull() & F.col("match_package").isNotNull())
        .groupBy(F.col("match_package").alias(PACKAGE))
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    others = target.join(named, key, "left_anti").select(*target.columns)
    return by_key.unionByName(smallest_of_packages(others, counts, key))


def _entities_of_requests(reqs: DataFrame) -> DataFrame:
    sets_pkg = F.col("op").isin(*SETS_PACKAGE_ALWAYS) | (
        (F.col("op") == "update_one") & F.coalesce(F.array_contains("set_fields", PACKAGE), F.lit(False))
    )
    ents = F.array_compact(
        F.array(
            F.when(F.col("match_id").isNotNull(), F.concat(F.lit("d:"), F.col("match_id"))),
            F.when(F.col("doc_id").isNotNull(), F.concat(F.lit("d:"), F.col("doc_id"))),
            F.when(F.col("match_package").isNotNull(), F.concat(F.lit("p:"), F.col("match_package"))),
            F.when(sets_pkg & F.col(PACKAGE).isNotNull(), F.concat(F.lit("p:"), F.col(PACKAGE))),
        )
    )
    return reqs.select(
        F.concat(F.lit("r:"), F.col("seq").cast("string")).alias("item"), F.explode(ents).alias("entity")
    )


def _entities_of_documents(docs: DataFrame, key: str) -> DataFrame:
    ents = F.array_compact(
        F.array(
            F.concat(F.lit("d:"), F.col(key)),
            F.when(F.col(PACKAGE).isNotNull(), F.concat(F.lit("p:"), F.col(PACKAGE))),
        )
    )
    return docs.select(F.concat(F.lit("D:"), F.col(key)).alias("item"), F.explode(ents).alias("entity"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(entity, comp): the smallest entity of each connected component of the bipartite
    item-entity graph.

    Each round takes, for every entity, the smallest label among the entities it shares an
    item with, then jumps each label to its own label's label, which halves the remaining
    distance; rounds repeat until one changes nothing. Every round's labels are checkpointed
    to cut the lineage."""
    edges = edges.distinct().checkpoint()
    labels = edges.select("entity").distinct().withColumn("comp", F.col("entity")).checkpoint()
    while True:
        per_item = edges.join(labels, "entity").groupBy("item").agg(F.min("comp").alias("comp"))
        spread = edges.join(per_item, "item").groupBy("entity").agg(F.min("comp").alias("comp"))
        hop = labels.select(F.col("entity").alias("_via"), F.col("comp").alias("_hop"))
        jumped = spread.join(hop, spread["comp"] == hop["_via"], "left").select(
            "entity", F.least(F.col("comp"), F.coalesce(F.col("_hop"), F.col("comp"))).alias("comp")
        )
        nxt = jumped.checkpoint()
        changed = (
            nxt.alias("n").join(labels.alias("o"), "entity").where(F.col("n.comp") != F.col("o.comp")).limit(1).count()
        )
        labels = nxt
        if changed == 0:
            return labels


def _replayer(fields: tuple[str, ...], key: str, out_columns: list[str]):
    """A `mapInPandas` function over rows sorted by component: it gathers one component at a
    time (a component may span several Arrow batches) and replays it."""
    import pandas as pd

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        state: dict[str, dict] = {}
        by_pkg: dict[object, set] = {}

        def put(k, doc):
            drop(k)
            state[k] = doc
            by_pkg.setdefault(doc[PACKAGE], set()).add(k)

        def drop(k):
            doc = state.pop(k, None)
            if doc is not None:
                by_pkg.get(doc[PACKAGE], set()).discard(k)

        def present(v) -> bool:
            return v is not None and not (isinstance(v, float) and pd.isna(v)) and v is not pd.NaT

        docs = pdf[pdf["_kind"] == "doc"]
        for rec in docs.to_dict("records"):
            put(rec[key], {c: rec[c] for c in out_columns if c != key})
        reqs = pdf[pdf["_kind"] == "req"].sort_values("seq")
        for r in reqs.to_dict("records"):
            op = r["op"]
            mid, pkg, doc_id = r["match_id"], r["match_package"], r["doc_id"]
            new_doc = {**{f: r[f] for f in fields}, "_class": None}
            if op == "insert":
                if present(doc_id) and doc_id not in state:
                    put(doc_id, new_doc)
            elif op == "replace_one":
                if present(mid) and mid in state:
                    put(mid, new_doc)
                elif present(r["upsert"]) and bool(r["upsert"]) and present(doc_id):
                    put(doc_id, new_doc)
            elif op in ("update_one", "delete_one"):
                if present(mid):
                    k = mid if mid in state else None
                elif present(pkg):
                    members = by_pkg.get(pkg)
                    k = min(members) if members else None
                else:
                    k = None
                if k is None:
                    continue
                if op == "delete_one":
                    drop(k)
                else:
                    doc = dict(state[k])
                    listed = r["set_fields"]
                    for f in list(listed) if listed is not None else []:
                        if f in fields:
                            doc[f] = r[f]
                    put(k, doc)
            elif op == "delete_many" and present(pkg):
                for k in list(by_pkg.get(pkg, ())):
                    drop(k)
        rows = [{key: k, **doc} for k, doc in state.items()]
        return pd.DataFrame(rows, columns=out_columns)

    def run(batches):
        pending: list[pd.DataFrame] = []
        current = None
        for pdf in batches:
            for comp, piece in pdf.groupby("_comp", sort=False):
                if current is not None and comp != current:
                    yield replay(pd.concat(pending, ignore_index=True))
                    pending = []
                current = comp
                pending.append(piece)
        if pending:
            yield replay(pd.concat(pending, ignore_index=True))

    return run


def apply_request_log(
    target: DataFrame, requests: DataFrame, key: str = "_id", fields: tuple[str, ...] = MUTABLE_FIELDS
) -> DataFrame:
    """The collection after applying every request in ascending `seq`, each against the
    collection left by the previous one (see the module notes for how it is split).

    Intermediate results are checkpointed to the session's shared checkpoint folder."""
    from tidemark.plans.store import scratch_root

    scratch_root(target.sparkSession)
    reqs = distinct_requests(requests).checkpoint()
    reachable = reachable_documents(target, reqs, key).checkpoint()
    wiped = (
        reqs.where((F.col("op") == "delete_many") & F.col("match_package").isNotNull())
        .select(F.col("match_package").alias(PACKAGE))
        .distinct()
    )
    untouched = (
        target.join(reachable.select(key), key, "left_anti")
        .join(wiped, PACKAGE, "left_anti")
        .select(*target.columns)
    )
    edges = _entities_of_requests(reqs).unionByName(_entities_of_documents(reachable, key))
    labels = component_labels(edges)
    item_comp = edges.join(labels, "entity").groupBy("item").agg(F.min("comp").alias("_comp"))

    req_cols = ["seq", "op", "match_id", "match_package", "doc_id", "set_fields", "upsert"]
    req_rows = reqs.select(
        F.concat(F.lit("r:"), F.col("seq").cast("string")).alias("item"),
        F.lit("req").alias("_kind"),
        *[F.col(c) for c in req_cols],
        *[F.col(f) for f in fields],
        F.lit(None).cast("string").alias(key),
        F.lit(None).cast("string").alias("_class"),
    )
    doc_rows = reachable.select(
        F.concat(F.lit("D:"), F.col(key)).alias("item"),
        F.lit("doc").alias("_kind"),
        *[F.lit(None).cast(reqs.schema[c].dataType).alias(c) for c in req_cols],
        *[F.col(f) for f in fields],
        F.col(key),
        F.col("_class"),
    )
    rows = req_rows.unionByName(doc_rows).join(item_comp, "item")
    ordered = rows.repartition("_comp").sortWithinPartitions("_comp")
    out_schema = StructType([target.schema[c] for c in target.columns])
    replayed = ordered.mapInPandas(_replayer(tuple(fields), key, list(target.columns)), schema=out_schema)
    return untouched.unionByName(replayed)
