"""Finding the items of a benchmark inside long documents.

An item counts as leaked into a document that contains at least four fifths of its five-word
shingles. Each item is represented by the shingles with the smallest hashes (a bottom-k
MinHash sketch). Items are partitioned by size, and the sketches of a partition are just so
long that a document containing enough of an item must share some of its sketch; documents,
however long, need no sketch. What the search finds is verified on all shingles.

Everything is a DataFrame expression. The sketches hold about a fifth of the benchmark's
shingles; Spark broadcasts them where their measured size allows and joins by hash where not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

SHINGLE = 5
CONTAINED = 0.8
# Sketch values that a match must share beyond the least that can be missing.
SPARE = 3


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.transform(F.split(plain, " "), lambda w: F.xxhash64(w))


def shingle_rows(texts: DataFrame, key: str) -> DataFrame:
    """(key, shingle): one row per hashed shingle of each text, repeats included."""
    words = texts.select(key, word_hashes(F.col("text")).alias("w")).where(F.size("w") >= SHINGLE)
    starts = F.sequence(F.lit(1), F.size("w") - SHINGLE + 1)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.element_at("w", i + j) for j in range(SHINGLE)]))
    return words.select(key, F.explode(runs).alias("shingle"))


def sketch_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct shingles of the items (item_id, shingle, n_shingles), and their sketches
    (item_id, shingle, needed): a document must share `needed` of an item's sketch.

    Shingles that fewer items have come first, so a phrase common to many questions enters a
    sketch last.
    """
    rows = shingle_rows(items.select("item_id", "text"), "item_id").distinct()
    n_items = F.count("*").over(Window.partitionBy("shingle"))
    n_shingles = F.count("*").over(Window.partitionBy("item_id"))
    rows = stored(rows.select("item_id", "shingle", n_items.alias("n_items"), n_shingles.alias("n_shingles")), "item-shingles")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    missing = F.floor((1 - CONTAINED) * largest + 1e-9)
    length = F.least(F.col("n_shingles"), missing + SPARE)
    needed = length - F.floor((1 - CONTAINED) * F.col("n_shingles") + 1e-9)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("n_items", "shingle"))
    ranked = rows.select("item_id", "shingle", rank.alias("rank"), length.alias("length"), needed.alias("needed"))
    sketches = ranked.where("rank <= length").select("item_id", "shingle", "needed")
    return rows.select("item_id", "shingle", "n_shingles"), stored(sketches, "item-sketches")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) of each item found in a document
    of `docs` (doc_id, text), for the benchmark `items` (item_id, text).

    Null and empty texts contain nothing. Items of fewer than five words have no shingle and
    are never found. Rows with the same id are one document or one item. Extra columns are
    ignored.
    """
    all_shingles, sketches = sketch_items(items)
    texts = docs.select("doc_id", "text")
    shared = shingle_rows(texts, "doc_id").join(sketches, "shingle").distinct()
    near = shared.groupBy("doc_id", "item_id").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    near = stored(near.where("n >= needed").select("doc_id", "item_id"), "leak-candidates")

    found = texts.alias("d").join(near.select("doc_id").distinct().alias("c"), F.expr("d.doc_id <=> c.doc_id"), "left_semi")
    wanted = all_shingles.join(near.select("item_id").distinct(), "item_id", "left_semi")
    pairs = shingle_rows(found, "doc_id").join(wanted, "shingle").distinct()
    checked = pairs.alias("p").join(near.alias("n"), F.expr("p.doc_id <=> n.doc_id AND p.item_id = n.item_id"), "left_semi")
    counted = checked.groupBy("doc_id", "item_id").agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_shared"))
    return counted.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= CONTAINED)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no item, with all their columns."""
    leaked = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaked")
    return docs.alias("d").join(leaked.alias("l"), F.expr("d.doc_id <=> l.doc_id"), "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
