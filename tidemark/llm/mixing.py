"""Mixing sources to target weights by weighted random sampling without replacement.

Each document draws an exponential key whose rate is its quality (the method of Efraimidis
and Spirakis): in ascending order of the keys, better documents tend to come first. A source
is taken whole as often as its target allows, then the rest of the target is filled in key
order. Only the key at which a source's selection ends has to be found, so nothing sorts a
whole source: sums over bins of keys find the bin of that key, and only this bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored, word_count

# Documents per bin of keys; a source has as many bins as its documents need.
BIN_ROWS = 2_000


def letter_share(text: Column) -> Column:
    """Quality of a text between 0.1 and 1.1: the share of its characters that are letters
    or white space."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(F.lit(0.1) + kept / F.greatest(F.length(text), F.lit(1)), F.lit(0.1))


def draw(doc_id: Column, text: Column, quality: Column, seed: int) -> Column:
    """The exponential key of a document, the same in every run with the same seed."""
    bits = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 53))
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / quality


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Adds `target` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn. Together they get
    `share` times all sizes, none more than `cap` times its own; what a capped source cannot
    take goes to the others by weight. So every target is min(cap * size, level * weight),
    and the level is the one at which the targets add up. It is found by walking the sources
    in the order in which they reach their caps. One task handles these few rows: one per
    source, never per document.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
    full = F.col("source_size") * F.lit(float(cap))
    reach = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum(full).over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(reach.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    levels = sizes.withColumn("weight", weight).withColumn("level", (total - capped_before) / weight_left)
    fits = F.when(F.col("level") <= full / F.col("weight"), F.struct((full / F.col("weight")).alias("reach"), "level"))
    level = F.coalesce(F.min(fits).over(Window.partitionBy()).getField("level"), F.lit(float("inf")))
    return levels.withColumn("target", F.least(full, level * F.col("weight"))).select("source", "source_size", "target")


def plan_mix(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """One row per source of `sized` (source, size, key): source_size, target, the complete
    `epochs` to take and the `last_key` up to which documents are taken once more.

    The document at which the target is met is taken if that brings the total nearer to it.
    Documents with equal keys are taken together. A source without words gets nothing.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = stored(sources, "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, cap)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = stored(plan.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source")).select("p.*", "s.n_docs"), "mix-targets")

    n_bins = F.ceil(F.col("n_docs") / BIN_ROWS)
    binned = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", "p.rest", F.floor(n_bins * (1 - F.exp(-F.col("d.key")))).alias("bin")
    )
    by_bin = binned.groupBy("source", "bin", "rest").agg(F.sum("size").alias("words"), F.max("key").alias("top"))
    order = Window.partitionBy("source").orderBy("bin")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = by_bin.select("source", "bin", "rest", "words", before.alias("before"), F.lag("top").over(order).alias("top_before"))
    edge = bins.where("before <= rest").groupBy("source").agg(F.max_by(F.struct("bin", "before", "top_before"), "bin").alias("edge"))
    edge = stored(edge.select("source", "edge.*"), "mix-edges")

    inside = binned.alias("d").join(edge.alias("e"), F.expr("d.source <=> e.source AND d.bin = e.bin"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("d.source").orderBy("key"))
    taken = inside.select("d.source", "key", (running - F.col("size") / 2 <= F.col("rest")).alias("taken"))
    last = taken.where("taken").groupBy("source").agg(F.max("key").alias("last_key"))
    return stored(
        plan.alias("p")
        .join(edge.alias("e"), F.expr("p.source <=> e.source"), "left")
        .join(last.alias("l"), F.expr("p.source <=> l.source"), "left")
        .select("p.source", "p.source_size", "p.target", "p.epochs", F.expr("coalesce(l.last_key, e.top_before, -1D)").alias("last_key")),
        "mix-plan",
    )


COPIES = "p.epochs + IF(d.key <= p.last_key, 1, 0)"


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    key = draw(F.col("doc_id"), F.col("text"), letter_share(F.col("text")), seed)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))


def mix_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """How many words of each document of `docs` (doc_id, text, source) a mix takes: doc_id,
    size, source_size, target, taken, copies, source.

    Null texts have no words and null is a source of its own. Repeated rows are drawn like
    any others; rows equal in id and text share their draw. Extra columns are ignored.
    """
    sized = stored(sized_documents(docs, seed), "mix-sizes")
    plan = plan_mix(sized, **settings)
    drawn = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    copies = F.expr(COPIES).cast("long")
    return drawn.select(
        "d.doc_id", "d.size", "p.source_size", "p.target", (copies * F.col("d.size")).alias("taken"), copies.alias("copies"), "d.source"
    )


def write_mix(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The documents of the mix themselves, each as often as the mix takes it, with all their
    columns."""
    plan = plan_mix(stored(sized_documents(docs, seed), "mix-sizes"), **settings)
    key = draw(F.col("doc_id"), F.col("text"), letter_share(F.col("text")), seed)
    drawn = docs.select(F.struct("*").alias("doc"), "source", key.alias("key"))
    repeated = drawn.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.doc", F.explode(F.expr(f"array_repeat(1, int({COPIES}))"))
    )
    return repeated.select("doc.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share one and a half times
    the corpus, none more than twice its own size."""
    return mix_documents(read_table(spark, folder, "documents"))
