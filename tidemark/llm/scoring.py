"""Scoring texts with a probabilistic suffix tree over words and phrases.

The next word depends on the longest context of preceding words that the tree retains. A
context is retained when what follows it diverges from what follows the next shorter context
by more than its size explains. Without a retained context a word has its add-one frequency,
so a word never seen still has a probability.

The tree has two parts:

- Frequent words, and frequent runs of a few words, are sent to every task. Runs with less
  than a millionth of all tokens are left out of this part, which bounds it.
- Longer contexts predict whole phrases, and are kept from their second occurrence on, however
  large the corpus is. So a passage that a few documents share is learnt at any size. This part
  grows with the corpus, so no task holds it: the phrases of all documents are shuffled once, by
  their contexts, and counted where they meet.

A phrase ends where a hash of its last two words says so, every eight words on average. Equal
passages are therefore cut alike wherever they stand. The counts of less frequent words are sent
to every task as well; only rare words meet theirs in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Share of all tokens that a run of words needs to be kept; its inverse bounds their number.
SHARE = 1e-6
# Words this much less frequent than those in runs are still sent to every task with their counts.
LESS = 0.1
# Words in the longest run: two of context and the next one.
LONGEST = 3
# Words of context before a phrase.
CONTEXT = 4
# Probability that a phrase is drawn from those that followed its context before; otherwise it is
# made up word by word.
RECALLED = 0.25
# Occurrences from which on a phrase after its context is kept.
LEAST = 2
# One in so many pairs of words ends a phrase.
_PHRASE = 8
# Odd factors of the hashes.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Distinct words, or runs, that a task gathers before it passes their counts on.
_GATHERED = 500_000
# Texts that a task holds as words at a time.
_GROUP = 128


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words of a text, then its end as an empty word; null is an empty text."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), b""]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, a few texts at a time: words take many times a text's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, _GROUP):
            yield batch.slice(start, _GROUP)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in the texts."""
    learnt: Counter[bytes] = Counter()

    def gathered() -> pa.RecordBatch:
        columns = [pa.array(list(learnt), pa.binary()), pa.array(list(learnt.values()), pa.int64())]
        learnt.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            learnt.update(tokens(text.as_py()))
            if len(learnt) > _GATHERED:
                yield gathered()
    yield gathered()


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted values in the sorted keys, -1 for those that are not there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


class SuffixTree:
    """Frequent words and runs of words, and how they predict the next word.

    A run is numbered within its length. Its key joins the number of the run without its last
    word and the number of that word.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, n_train: int, n_distinct: int):
        self.words = words
        self.log_floor = float(np.log10(n_train + n_distinct + 1))
        self.base = (counts + 1) / (n_train + n_distinct + 1)
        self.counts = [counts]
        self.keys: list[np.ndarray] = []
        self.shorter = [np.zeros(len(counts), np.int64)]  # the run without its first word
        self.kept: list[np.ndarray] = []  # total of the kept next words; 0: context not retained
        self.escape: list[np.ndarray] = []  # weight of the shorter context's distribution

    def numbers(self, texts: list[list[bytes]], place: dict[bytes, int]) -> np.ndarray:
        """Word numbers of all texts in a row, -1 for words that are not frequent. Each text
        starts after a break (-1) and an end, the context of its first word."""
        get = place.get
        parts = [np.fromiter(map(get, t, repeat(-1)), np.int64, len(t)) for t in texts]
        start = np.array([-1, get(b"", -1)])
        return np.concatenate([x for p in parts for x in (start, p)])

    def runs(self, word: np.ndarray, length: int) -> np.ndarray:
        """Keys of the runs of `length` words that end at each word, -1 where the run without
        its last word or without its first is not frequent: then neither is the whole."""
        run = word
        for n in range(2, length + 1):
            before = np.concatenate([[-1], run[:-1]])
            key = np.where((before >= 0) & (run >= 0), before << 32 | word, -1)
            run = key if n == length else np.where(key >= 0, _find(self.keys[n - 2], key), -1)
        return run

    def grow(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Adds the next longer runs and tests which of their contexts diverge."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        context, word = keys >> 32, keys & 0xFFFFFFFF
        if self.keys:
            shorter = _find(self.keys[-1], self.shorter[-1][context] << 32 | word)
            usual = self.counts[-1][shorter] / self.counts[-2][self.shorter[-1][context]]
        else:
            shorter, usual = word, self.base[word]
        size = len(self.counts[-1])
        total = self.counts[-1].astype(float)
        kinds = np.bincount(context, minlength=size)
        gain = np.bincount(context, 2 * counts * np.log(counts / total[context] / usual), size)
        retained = gain > kinds * np.log(np.maximum(total, 2))
        kept = np.where(retained, np.bincount(context, counts, size), 0.0)
        self.kept.append(kept)
        self.escape.append(np.maximum(total - kept, 0) + kinds)
        self.keys.append(keys)
        self.counts.append(counts)
        self.shorter.append(shorter)

    def log10(self, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each word number in its context. For a word that is not
        frequent it is the part that multiplies the word's add-one frequency."""
        p = np.append(self.base, 1.0)[word]
        run = word
        for keys, counts, kept, escape in zip(self.keys, self.counts[1:], self.kept, self.escape, strict=True):
            before = np.concatenate([[-1], run[:-1]])
            run = np.where((before >= 0) & (word >= 0), _find(keys, before << 32 | np.maximum(word, 0)), -1)
            known = (before >= 0) & (kept[before] > 0)
            n = np.where(run >= 0, counts[run] if len(counts) else 0, 0)
            p = np.where(known, (n + escape[before] * p) / (kept[before] + escape[before]), p)
        return np.log10(p)


def learn(texts: DataFrame, words: DataFrame, share: float) -> tuple[SuffixTree, int]:
    """The tree of the training texts (text), and the number of their tokens."""
    spark = texts.sparkSession
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2.0, share * n_train)
    frequent = words.where(F.col("n") >= least).toArrow().sort_by([("n", "descending")])
    tree = SuffixTree(frequent.column("word").to_pylist(), frequent.column("n").to_numpy(), n_train, n_distinct)
    for length in range(2, LONGEST + 1) if frequent.num_rows else []:
        sent = spark.sparkContext.broadcast(tree)

        def count_runs(batches: Iterator[pa.RecordBatch], length=length, sent=sent) -> Iterator[pa.RecordBatch]:
            place = dict(zip(sent.value.words, range(len(sent.value.words)), strict=True))
            gathered, size = [np.empty(0, np.int64)], 0

            def counted() -> pa.RecordBatch:
                keys, n = np.unique(np.concatenate(gathered), return_counts=True)
                return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["run", "n"])

            for batch in _groups(batches):
                found = sent.value.runs(sent.value.numbers([tokens(t.as_py()) for t in batch.column("text")], place), length)
                gathered.append(found[found >= 0])
                size += len(gathered[-1])
                if size > 4 * _GATHERED:
                    yield counted()
                    gathered[1:], size = [], 0
            yield counted()

        counted = texts.mapInArrow(count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        runs = counted.where(F.col("n") >= least).toArrow()
        tree.grow(runs.column("run").to_numpy(), runs.column("n").to_numpy())
    return tree, n_train


def phrases(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the phrases of the texts start, counted over the words of all texts in a row, and
    hashes of each phrase's context and of both together. No phrase spans two texts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    word = np.fromiter(map(crc32, chain.from_iterable(texts)), np.uint64, int(sizes.sum())) + np.uint64(1)
    word = word * _MIX
    word ^= word >> np.uint64(29)
    first = np.cumsum(sizes) - sizes
    inside = np.arange(len(word)) - np.repeat(first, sizes)  # words before it in its text
    pair = word.copy()
    pair[1:] += word[:-1] * _STEP
    ends = (pair * _MIX) >> np.uint64(40)
    begins = inside == 0
    begins[1:] |= (ends[:-1] % np.uint64(_PHRASE) == 0) & (inside[1:] > 1)
    starts = np.flatnonzero(begins)

    context = np.zeros(len(starts), np.uint64)
    for back in range(1, CONTEXT + 1):
        before = np.where(inside[starts] >= back, word[np.maximum(starts - back, 0)], np.uint64(0))
        context = (context + before) * _STEP
        context ^= context >> np.uint64(31)
    lengths = np.diff(np.append(starts, len(word)))
    power = np.cumprod(np.full(int(lengths.max(initial=1)), _STEP))
    phrase = np.add.reduceat(word * power[np.arange(len(word)) - np.repeat(starts, lengths)], starts)
    run = (phrase ^ (phrase >> np.uint64(32))) * _MIX + context
    return starts, context.view(np.int64), run.view(np.int64)


def _recalled(total: Column, diverges: Column) -> Column:
    """Log10 of the probability of a phrase that followed its context `n` times of `total`; null
    where it is made up word by word, which gives it `most` at best."""
    recalled = F.log10(F.lit(RECALLED) * F.col("n")) - F.log10(total)
    return F.when((F.col("n") >= LEAST) & diverges & (recalled > F.col("most")), recalled)


def recall_phrases(parts: DataFrame) -> DataFrame:
    """Adds `recalled`, the log10 of the probability with which its context predicts a phrase,
    null where it does not, and leaves out the rows that then add nothing to a text's sums.

    `parts` has one row per phrase: place (its context), run (context and phrase), highest (the
    most that its words can give it, as log10; null where it is not learnt from), text (not null
    for the first phrase of a text) and rare (words to look up). A context is retained when its
    phrases diverge from what the words predict.

    All texts begin in the same context. So that no task gets them all, the place of a first
    phrase is its run, and the totals of their context are summed up afterwards.
    """
    learnt = F.col("highest").isNotNull()
    totals = {
        "total": F.count("highest"),
        "kinds": F.sum(F.when(learnt, 1 / F.col("n"))),
        "gain": F.sum(F.when(learnt, F.log10("n") - F.col("most"))),
    }
    same, beside = Window.partitionBy("place", "run"), Window.partitionBy("place")
    counted = (
        parts.repartition("place")
        .withColumns({"n": F.count("highest").over(same), "most": F.max("highest").over(same)})
        .withColumns({name: total.over(beside) for name, total in totals.items()})
    )
    diverges = F.col("gain") - F.col("total") * F.log10("total") > F.round("kinds") * F.log10("total")
    is_first = F.col("text").isNotNull()
    found = counted.withColumn("recalled", F.when(~is_first, _recalled(F.col("total"), diverges)))
    found = stored(found.where(is_first | F.col("recalled").isNotNull() | (F.size("rare") > 0)).drop("place", "run", *totals), "phrases")
    total, first_diverge = found.where(is_first).agg(*(t.alias(name) for name, t in totals.items())).select("total", diverges).first()
    at_first = _recalled(F.lit(total), F.lit(bool(first_diverge)))
    return found.withColumn("recalled", F.when(is_first, at_first).otherwise(F.col("recalled")))


def score_documents(docs: DataFrame, held_out: Column, share: float = SHARE) -> DataFrame:
    """Scores each row of `docs` (doc_id, text; other columns are ignored) with a model learnt
    from the rows for which the condition `held_out` is not true.

    Returns doc_id, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (single words with add-one smoothing) and score (the suffix
    tree), both log10. Null texts are empty ones and have one token. Repeated rows are scored
    each. Without any training text every token has probability 1 in base_score.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = texts.where("NOT held_out").select("text")
    counted = learnt.mapInArrow(_count_words, "word binary, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    tree, n_train = learn(learnt, words, share)
    # No word outside the tree is more frequent than `least`.
    least = max(2.0, share * n_train)
    is_rare = F.col("n") < max(2.0, LESS * least)
    less = words.where(~is_rare & (F.col("n") < least)).toArrow()
    sent = spark.sparkContext.broadcast((tree, less.column("word").to_pylist(), less.column("n").to_numpy()))
    rare_at_most = float(np.log10(least + 1)) - tree.log_floor
    made_up = float(np.log10(1 - RECALLED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per phrase; the first of a text has the sums over its words that are not rare."""
        model, others, counts = sent.value
        size = len(model.words)
        place = dict(zip(chain(model.words, others), range(size + len(others)), strict=True))
        base = np.concatenate([np.log10(model.base), np.log10(counts + 1) - model.log_floor, [0.0]])
        row = TaskContext.get().partitionId() << 36
        for batch in _groups(batches):
            listed = [tokens(t.as_py()) for t in batch.column("text")]
            sizes = np.fromiter(map(len, listed), np.int64, len(listed))
            first = np.cumsum(sizes) - sizes
            # The tree's word numbers have two more places before each text.
            real = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(listed) + 1), sizes)
            numbers = model.numbers(listed, place)
            in_tree = np.where(numbers < size, numbers, -1)
            score, number, outside = model.log10(in_tree)[real], numbers[real], in_tree[real] < 0
            rare = number < 0
            starts, context, run = phrases(listed)
            of_text = np.searchsorted(first, starts, "right") - 1
            opening = np.searchsorted(starts, first)
            context[opening] = run[opening]
            highest = np.add.reduceat(score + np.where(outside, rare_at_most, 0.0), starts) + made_up
            by_words = (np.add.reduceat(score + np.where(outside, base[number], 0.0), starts) + made_up).astype(np.float32)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)[of_text]

            sums = pa.StructArray.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.add.reduceat((~rare).astype(np.int64), first)),
                    pa.array(np.add.reduceat(base[number], first)),
                    pa.array(np.add.reduceat(by_words.astype(float), opening)),
                ],
                ["doc_id", "known", "base", "score"],
            )
            of_first, not_first = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
            of_first[opening], not_first[opening] = np.arange(len(listed)), False
            ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(context),
                    pa.array(run),
                    pa.array(row + of_text),
                    pa.array(highest.astype(np.float32), mask=held_out),
                    pa.array(by_words),
                    sums.take(pa.array(of_first, mask=not_first)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(list(compress(chain.from_iterable(listed), rare)), pa.binary())),
                ],
                ["place", "run", "row", "highest", "by_words", "text", "rare"],
            )
            row += len(listed)

    kind = texts.schema["doc_id"].dataType.simpleString()
    parts = texts.mapInArrow(
        cut,
        "place long, run long, row long, highest float, by_words float, "
        f"text struct<doc_id: {kind}, known: long, base: double, score: double>, rare array<binary>",
    )
    found = recall_phrases(parts)
    zero = F.lit(0.0)
    by_text = found.where("text IS NOT NULL OR recalled IS NOT NULL").select(
        "row",
        "text.doc_id",
        F.coalesce("text.known", F.lit(0)).alias("n_tokens"),
        F.coalesce("text.known", F.lit(0)).alias("n_known"),
        F.coalesce("text.base", zero).alias("base_score"),
        (F.coalesce("text.score", zero) + F.coalesce(F.col("recalled") - F.col("by_words"), zero)).alias("score"),
    )
    # Words that only other texts have are in no row of `words`.
    of_word = F.log10(F.coalesce("w.n", F.lit(0)) + 1) - tree.log_floor
    by_word = (
        found.select("row", F.col("recalled").isNotNull().alias("is_recalled"), F.explode("rare").alias("word"))
        .join(words.where(is_rare).alias("w"), "word", "left")
        .select(
            "row",
            F.lit(None).cast(kind).alias("doc_id"),
            F.lit(1).alias("n_tokens"),
            F.col("w.n").isNotNull().cast("int").alias("n_known"),
            of_word.alias("base_score"),
            F.when(F.col("is_recalled"), 0.0).otherwise(of_word).alias("score"),
        )
    )
    sums = by_text.unionByName(by_word).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))
    )
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(read_table(spark, folder, "documents"), held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])
