"""How filters on documents act together: what each one removes in every possible order.

A first pass notes which filters each document fails, as one bit per filter. The documents of a
part then fall into at most one cell per combination of bits, and all orders of the filters are
worked out on those cells: a recursive query extends every order by one unused filter at a time,
so its cost does not depend on the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

# Fewest words, least share of distinct words and largest share of capital letters, in percent.
LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10

# The filters in order of their bits: too short, repetitive, shouting, with symbols, a copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """Bits of the filters that judge a UTF-8 text by itself and that it fails."""
    words = text.split()
    length = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * capitals > MOST_CAPITALS * length,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def find_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, fails): which filters each row of `docs` (doc_id, text, `part`) fails.

    Null texts and parts are empty ones. A document is a copy if its text is that of a smaller
    doc_id; rows that share an id are judged each, and rows without an id are no copies. Other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, fails = [], []
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py()
                digests.append(hashlib.sha256(text).digest())
                fails.append(text_failures(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(fails, pa.int32())],
                ["doc_id", "part", "digest", "fails"],
            )

    texts = docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((part, "part"), ("text", "text"))))
    judged = stored(texts.mapInArrow(run, f"doc_id {kind}, part string, digest binary, fails int"), "filter-failures")
    # One text may have any number of copies. Its smallest id is found by partial aggregation,
    # and joining on the id as well as the text spreads the copies over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.col("fails").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("fails"))


def count_cells(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cells): per part, the documents of each combination of failed filters, and how many
    of them `labels` (doc_id, quality, toxic) calls good or toxic. Repeated labels count once."""
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))))
    marked = failures.join(known, "doc_id", "left").groupBy("part", "fails")
    cells = marked.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    return cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))


# `applied` holds the bits of the filters before this step, `f` is the step's own filter.
ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<
    step: int, filter: string, kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {cells}
  UNION ALL
  SELECT part, concat(filter_order, f.letter), applied | f.bit, array_append(steps, named_struct(
    'step', length(filter_order) + 1,
    'filter', f.letter,
    'kept', aggregate(cells, 0L, (s, c) -> s + if(c.fails & (applied | f.bit) = 0, c.n, 0L)),
    'removed', aggregate(removed, 0L, (s, c) -> s + c.n),
    'redundant', aggregate(cells, 0L, (s, c) -> s + if(c.fails & f.bit > 0 AND c.fails & applied > 0, c.n, 0L)),
    'unique_fails', aggregate(cells, 0L, (s, c) -> s + if(c.fails = f.bit, c.n, 0L)),
    'good_lost', aggregate(removed, 0L, (s, c) -> s + c.good),
    'toxic_lost', aggregate(removed, 0L, (s, c) -> s + c.toxic)))
  FROM (
    SELECT *, filter(cells, c -> c.fails & f.bit > 0 AND c.fails & applied = 0) AS removed
    FROM (
      SELECT o.*, c.cells, explode(filter(
        transform(sequence(1, length(:letters)), i -> named_struct('letter', substring(:letters, i, 1), 'bit', shiftleft(1, i - 1))),
        f -> applied & f.bit = 0)) AS f
      FROM orders o JOIN {cells} c ON o.part = c.part
    )
  )
)
SELECT part, filter_order, inline(steps) FROM orders WHERE length(filter_order) = length(:letters)
"""

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def audit_orders(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step keeps,
    removes, or would have removed had an earlier one not done so.

    `shapley` adds up what the step's filter removes over all orders. Without cells there are no
    rows. The result has a row per part and step of all orders, whatever the number of documents.
    """
    spark = cells.sparkSession
    cells = stored(cells, "filter-cells")
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        steps = stored(spark.sql(ORDERS_SQL, {"letters": letters}, cells=cells), "filter-orders")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    by_filter = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(by_filter, ["part", "filter"]).drop("filter")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters on all documents, by language."""
    failures = find_failures(read_table(spark, folder, "documents"))
    return audit_orders(count_cells(failures, read_table(spark, folder, "labels")))
