"""Near-duplicate documents by weighted MinHash.

A text is a set of five-word shingles, each weighing more the more often it occurs. Its
signature follows ProbMinHash: every shingle arrives again and again at random times, at a
rate equal to its weight, each time at one register; a register keeps the shingle that came
first, and arrivals stop once they are later than every register's first. Two signatures
agree in a register with the probability Jaccard similarity of the texts.

Texts whose signatures agree in a whole band are candidates. In each bucket of a band the
members are compared with one leader, never with each other: what matches the leader is in
its class, and the rest is split by further registers and compared again, three times. That
joins most classes at little cost, but a leader can keep similar texts apart, above all among
pages of one template. So the texts of every bucket in which a leader and a member differed
are joined once more by their rarest shingles, which finds all similar pairs among them. Exact
similarity decides every comparison. Classes are the connected components of the matches.
Copies of a text count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import plain_words, read_table, stored

SHINGLE = 5
SIMILAR = 0.8
# 25 bands of 5 registers miss one pair in 20,000 at similarity 0.8. The spare registers split
# what remains of a bucket, two in each further comparison.
BANDS, ROWS, TURNS = 25, 5, 4
REGISTERS = BANDS * ROWS + 2 * (TURNS - 1)
_GROUP = 256
# Shingles in more texts than this are joined by the sizes of both texts too.
_COMMON = 50
# Texts of a large class that another text is compared with first, for each early shingle.
_FIRST = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of a text in ascending order, and their counts. A text of
    fewer than five words is one shingle; one without words has a shingle of its own kind."""
    words = plain_words(text)
    hashes = _mix(np.fromiter(map(crc32, words), np.uint64, len(words)))
    n = max(len(words) - SHINGLE + 1, 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        runs = runs * _STEP + hashes[i : i + n]
    return np.unique(_mix(runs) >> np.uint64(32), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of registers per text. A register holds its first arrival's time in the upper
    half and the shingle in the lower half until all have arrived; then only the shingle."""
    owner = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
    shingle = np.concatenate([s for s, _ in texts])
    rate = 1 + np.log(np.concatenate([n for _, n in texts]))
    first = np.full((len(texts), REGISTERS), np.iinfo(np.uint64).max)
    state, time = _mix(shingle), np.zeros(len(shingle))
    while len(owner):
        state = state + _STEP
        draw = _mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate
        register = (_mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | shingle
        np.minimum.at(first, (owner, register), arrival)
        early = arrival < first.max(axis=1)[owner]
        owner, shingle, rate, state, time = (x[early] for x in (owner, shingle, rate, state, time))
    return first & np.uint64(0xFFFFFFFF)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of the distinct texts of a task."""
    done: set[bytes] = set()
    for batch in batches:
        new = []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text"), strict=True):
            if node not in done:
                done.add(node)
                new.append((node, shingles(text.as_py())))
            if len(new) == _GROUP:
                yield _signed(new)
                new = []
        if new:
            yield _signed(new)


def _signed(texts: list[tuple[bytes, tuple[np.ndarray, np.ndarray]]]) -> pa.RecordBatch:
    registers = signatures([s for _, s in texts])
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for i in range(ROWS):
        bands = _mix(bands * _STEP + registers[:, i : BANDS * ROWS : ROWS])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([node for node, _ in texts], pa.binary()),
            pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            pa.array(list(registers[:, BANDS * ROWS :].astype(np.int64)), pa.list_(pa.int64())),
            pa.array([s.astype(np.uint32).view(np.int32) for _, (s, _) in texts], pa.list_(pa.int32())),
        ],
        ["node", "bands", "spare", "shingles"],
    )


def text_key(text: Column) -> Column:
    """Digest that only copies of a text share; null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """`pairs` (leader, node) with whether their texts (node, shingles) are similar."""
    both = F.size(F.array_intersect("a", "b"))
    similar = both >= SIMILAR * (F.size("a") + F.size("b") - both)
    shown = pairs.join(texts.select("node", F.col("shingles").alias("b")), "node").join(
        texts.select(F.col("node").alias("leader"), F.col("shingles").alias("a")), "leader"
    )
    return stored(shown.select("leader", "node", similar.alias("similar")), "compared-pairs")


def matches(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similar pairs (leader, node), and the texts (node, shingles) that may have further ones:
    the members of buckets in which not all are similar to the leader."""
    texts = signed.select("node", "shingles")
    buckets = signed.select("node", "spare", F.explode("bands").alias("bucket"))
    links = signed.select(F.col("node").alias("leader"), "node").limit(0)
    for turn in range(TURNS):
        leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        leaders = leaders.where("leader <> last").drop("last")
        members = stored(buckets.join(leaders, "bucket").where("node <> leader"), "bucket-members")
        pairs = members.select("leader", "node").distinct()
        if turn == 0:
            # Later comparisons are among the same texts.
            needed = pairs.select("node").union(pairs.select("leader")).distinct()
            sides = stored(texts.join(needed, "node", "left_semi").dropDuplicates(["node"]), "compared-texts")
        judged = _compared(pairs, sides)
        links = links.union(judged.where("similar").select("leader", "node"))
        apart = members.join(judged.where("NOT similar"), ["leader", "node"], "left_semi")
        if turn == 0:
            mixed = members.join(apart.select("bucket"), "bucket", "left_semi").select("node")
            unsettled = sides.join(mixed, "node", "left_semi")
        if turn + 1 == TURNS or apart.isEmpty():
            break
        part = F.xxhash64("bucket", *[F.col("spare")[i] for i in (2 * turn, 2 * turn + 1)])
        buckets = apart.select("node", "spare", part.alias("bucket"))
    return links.distinct(), unsettled


def early_shingles(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """The shingles by which all similar pairs of `texts` (node, shingles) with different roots
    can be found, with the root that most texts with the shingle have.

    In any fixed order of shingles, the first one that two texts share leaves room for all
    others they share. So it stands early in both, and with the rarest first, few unlike texts
    have such a shingle in common. Shingles found under one root only cannot be shared and
    come before all others.
    """
    texts = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    each = texts.select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    held = held.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots"))
    shared = held.where("roots > 1").select("shingle", "n", F.col("most.root").alias("usual"))
    found = F.sort_array(F.collect_list(F.struct("n", "shingle", "usual"))).alias("found")
    listed = each.join(shared, "shingle").groupBy("node", "size").agg(found)
    # Similar texts share four ninths of their summed sizes, and four fifths of the larger.
    listed = listed.where("5 * size(found) >= 4 * size")
    early = listed.select("node", "size", F.size("found").alias("left"), F.posexplode("found").alias("place", "found"))
    early = early.select("node", "size", "found.*", F.expr("9 * (left - place) div 4 - size").alias("reach"))
    early = early.where("5 * reach >= 4 * size")

    def step(size: str) -> str:
        return f"CAST(floor(ln({size}) / ln(1.01)) AS INT)"

    partners = f"sequence({step('ceil(0.8 * size)')}, {step('least(reach, 1.25 * size)')})"
    common = f"n > {_COMMON}"
    early = early.withColumn("own", F.expr(f"IF({common}, {step('size')}, -1)"))
    early = early.withColumn("other", F.explode(F.expr(f"IF({common}, {partners}, array(-1))")))
    return stored(early.drop("n"), "early-shingles")


def missing_links(texts: DataFrame, early: DataFrame, roots: DataFrame, every: bool) -> DataFrame:
    """Similar pairs (leader, node) with different roots: all of them, or those found by
    comparing a text, for each of its early shingles, with a few texts of the most usual root."""
    of_text = roots.select("node", "root")
    of_usual = roots.select(F.col("node").alias("usual"), F.col("root").alias("usual_root"))
    early = early.join(of_text, "node", "left").join(of_usual, "usual", "left")
    early = early.withColumn("root", F.coalesce("root", "node")).withColumn("usual", F.coalesce("usual_root", "usual"))
    # Of two roots one is not the most usual; pairs are sought from that side.
    a, b = early.where("root <> usual"), early
    if not every:
        one = F.min_by(F.struct("node", "root", "size", "reach"), F.xxhash64("node", "shingle"))
        part = F.pmod(F.xxhash64("shingle", "node"), F.lit(_FIRST)).alias("part")
        b = early.where("root = usual").groupBy("shingle", "own", "other", part).agg(one.alias("one"))
        b = b.select("shingle", "own", "other", "one.*")
    meet = F.expr(
        "a.shingle = b.shingle AND a.own = b.other AND a.other = b.own AND a.root <> b.root AND a.size <= b.reach AND b.size <= a.reach"
    )
    pairs = a.alias("a").join(b.alias("b"), meet)
    pairs = pairs.select(F.least("a.node", "b.node").alias("leader"), F.greatest("a.node", "b.node").alias("node"))
    return _compared(pairs.distinct(), texts).where("similar").select("leader", "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (leader, node): the smallest node connected to
    it. Every round takes the smallest root among a node's neighbours, then that root's own
    root, until nothing changes."""
    both = links.select("leader", "node").union(links.select(F.col("node"), F.col("leader")).toDF("leader", "node"))
    both = stored(both, "links")
    roots = stored(both.groupBy("node").agg(F.min("leader").alias("near")).select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        seen = both.join(roots.withColumnRenamed("node", "leader"), "leader").groupBy("node").agg(F.min("root").alias("near"))
        lower = roots.join(seen, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        jump = lower.join(roots.select(F.col("node").alias("via"), F.col("root").alias("beyond")), "via")
        moved = stored(jump.select("node", "was", F.least("via", "beyond").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return roots


def classify(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, node, class_node) for each row of `docs` (doc_id, text): rows share a class when
    their texts are copies or are connected by pairs with at least four fifths of their
    shingles in common. class_id is the smallest doc_id of the class (null only where all are);
    the nodes are the digests of the row's text and of that document's.

    Null texts are empty, and all empty texts are copies. Rows with the same id are classed by
    their own text. Extra columns are ignored.
    """
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("node"))
    signed = texts.select("node", "text").mapInArrow(_sign, "node binary, bands array<long>, spare array<long>, shingles array<int>")
    links, unsettled = matches(stored(signed, "signatures"))
    roots = components(links)
    unsettled = stored(unsettled, "unsettled-texts")
    early = early_shingles(unsettled, roots)
    # The first, small comparison joins most of a large class, so that few pairs are left.
    for every in (False, True):
        missing = missing_links(unsettled, early, roots, every)
        if not missing.isEmpty():
            roots = components(roots.select(F.col("root").alias("leader"), "node").union(missing))
    members = texts.select("doc_id", "node").join(roots, "node", "left")
    members = stored(members.select("doc_id", "node", F.coalesce("root", "node").alias("root")), "classed")
    classes = members.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    first = F.struct("first.doc_id", "first.node")
    return members.join(classes.select("root", first.alias("first")), "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "node", F.col("first.node").alias("class_node")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each class, with all its columns: one with the smallest id."""
    first = stored(classify(docs).select("class_id", "class_node").distinct(), "first-of-class")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.class_id")) & (text_key(F.col("d.text")) == F.col("f.class_node"))
    kept = docs.alias("d").join(first.alias("f"), same, "left_semi")
    # Only rows equal in id and text are left to choose from.
    row = F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row")
    chosen = kept.select("d.doc_id", text_key(F.col("d.text")).alias("node"), row).dropDuplicates(["doc_id", "node"])
    return chosen.select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document."""
    return classify(read_table(spark, folder, "documents")).select("doc_id", "class_id")
