"""Quality rules for documents: how much of a text repeats itself.

A text is read as words. For several lengths, a rolling hash identifies every run of so many
words; the characters of words inside runs that occur more than once, and those of lines that
repeat an earlier line, are measured against all characters. A text fails where a share
exceeds its limit. Documents are judged one at a time, so the work is a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table

# Largest share of characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
# Largest share of characters inside lines that repeat an earlier one.
LINE_LIMIT = 0.20
# Fewest words of a text, and largest share of words in three-word runs that occur again.
LEAST_WORDS = 50
REPEATED_SHARE = 0.5

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_STEP = np.uint64(0x9E3779B97F4A7C15)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " + ", ".join(
    f"repeated_{n} double" for n in RUN_LIMITS
) + ", repeated_lines double, base_failed boolean, kept boolean"


def in_repeated_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of `length` words that occurs at least twice."""
    covered = np.zeros(len(words), bool)
    if len(words) <= length:
        return covered
    runs = words[: len(words) - length + 1].copy()
    for i in range(1, length):
        runs = runs * _STEP + words[i : len(words) - length + 1 + i]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    for i in range(length):
        covered[i : i + len(runs)] |= repeated
    return covered


def measure(text: str | None) -> tuple:
    """The values of `MEASURES` for one text; null is an empty text, which fails."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n_words = len(words)
    word_chars = len(text) - (len(data) - len(data.translate(None, _SPACES)))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = set(lines)
    hashes = np.fromiter(map(crc32, words), np.uint64, n_words) + np.fromiter(map(len, words), np.uint64, n_words) * _STEP
    sizes = np.fromiter(map(len, words), np.int64, n_words)
    n_repeat = int(in_repeated_runs(hashes, 3).sum())
    all_bytes = max(int(sizes.sum()), 1)
    shares = [float(sizes[in_repeated_runs(hashes, n)].sum() / all_bytes) for n in RUN_LIMITS]
    line_share = 1 - sum(map(len, distinct)) / max(sum(map(len, lines)), 1)
    failed = n_words < LEAST_WORDS or n_repeat > REPEATED_SHARE * n_words
    clean = line_share <= LINE_LIMIT and all(s <= most for s, most in zip(shares, RUN_LIMITS.values(), strict=True))
    return n_words, word_chars, n_symbols, len(lines) - len(distinct), n_repeat, *shares, line_share, failed, clean and not failed


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id and `MEASURES` of each row of `docs` (doc_id, text; other columns are ignored).
    Repeated rows are measured each."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(measure(t.as_py()) for t in batch.column("text")), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {MEASURES}")


def keep_readable(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text passes the rules, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([measure(t.as_py())[-1] for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for all documents."""
    return measure_documents(read_table(spark, folder, "documents"))
