"""Token counts of whole documents, kept in a cache that later runs add to.

A count depends only on the text and on the tokenizer, so the cache holds one row per digest
of a text, in one folder per digest of a tokenizer file and of the rule that cuts texts. A run
joins its documents' digests with the stored counts, encodes one document of each text that
has none, and appends those.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import join_spread, read_table, stored
from tidemark.plans.store import has_data, new_workspace

CACHE_SCHEMA = "digest binary, n_tokens long"

# Where a byte-level tokenizer always starts a new piece: before a space that follows a
# character other than white space. Inside mixed white space, such as spaces and no-break
# spaces in turn, it may not.
_CHUNK = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")
# Chunks whose counts a task remembers before it starts over; about 150 bytes each.
_REMEMBERED = 1_000_000


def _by_chunk(encode: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Counts texts as the sum over their chunks, encoding each new chunk once. A very long
    text then never becomes one very large encoding."""
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        totals = []
        for text in texts:
            chunks = Counter(_CHUNK.findall(text))
            if len(known) > _REMEMBERED:
                known.clear()
            new = [c for c in chunks if c not in known]
            known.update(zip(new, encode(new), strict=True))
            totals.append(sum(known[c] * n for c, n in chunks.items()))
        return totals

    return count


@lru_cache(maxsize=2)
def token_counter(model: bytes, suffix: str) -> Callable[[list[str]], list[int]]:
    """The function that counts the tokens of texts with a tokenizer file of the tokenizers
    (.json) or sentencepiece (.model) library, adding no tokens and cutting no text."""
    if suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    split = repr(tokenizer.pre_tokenizer)
    cuts_at_spaces = "ByteLevel(add_prefix_space=False" in split and "use_regex=True" in split
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    plain = tokenizer.normalizer is None and not any(" " in t for t in special)
    return _by_chunk(encode) if cuts_at_spaces and plain else encode


def count_tokens(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of `docs` (doc_id, text; other columns are
    ignored), adding to the counts stored in the folder `cache`.

    A null text counts as an empty one: 0 bytes, 0 tokens. Rows that repeat are each
    returned; equal texts are encoded once. Only digests are joined on the text's key, so a
    text that a third of the rows share moves as one representative.
    """
    spark = docs.sparkSession
    model = Path(tokenizer).read_bytes()
    suffix = Path(tokenizer).suffix
    counts_at = f"{cache.rstrip('/')}/{hashlib.sha256(model + _CHUNK.pattern.encode()).hexdigest()}"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    keyed = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "digests")

    wanted = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if has_data(spark, counts_at):
        wanted = wanted.join(spark.read.schema(CACHE_SCHEMA).parquet(counts_at), "digest", "left_anti")
    missing = stored(wanted, "uncounted")
    model_of = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(model_of.value, suffix)
        for batch in batches:
            n_tokens = pa.array(count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), n_tokens], ["digest", "n_tokens"])

    first = (texts["digest"] == missing["digest"]) & texts["doc_id"].eqNullSafe(missing["doc_id"])
    fresh = texts.join(missing, first, "left_semi").select("digest", "text")
    fresh.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(counts_at)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(counts_at).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return join_spread(keyed, counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token counts of all documents and whether each exceeds `limit` tokens. Without a
    `cache` folder the run counts everything, into a new one."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), cache or new_workspace(spark, "token-counts"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
