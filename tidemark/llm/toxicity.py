"""Predicting unwanted kinds of text with a chain of linear models.

Each category has a logistic regression over the words of a text. The models form a chain:
the probability that one predicts is an input of the next. In training this input comes from
models that have not seen the document (out-of-fold predictions), so a later model learns how
far it can trust the earlier ones.

The inputs are whole words and word beginnings, weighed by how densely they occur. The models
are fitted on a bounded sample of the labelled documents; every document is then scored in
one pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import plain_words, read_table, stored

# Labelled documents that the models are fitted on, and inputs chosen for each category.
SAMPLE = 6_000
INPUTS = 250
FOLDS = 5
# Most clean documents of the sample, as a share, that out-of-fold predictions may reject.
FALSE_ALARMS = 0.001

_BEGINNINGS = range(4, 9)
_REMEMBERED = 200_000


def _inputs_of(word: bytes) -> list[bytes]:
    """A word (closed by a space) and its beginnings in bytes."""
    return [word + b" ", *(word[:n] for n in _BEGINNINGS if n < len(word))]


class Inputs:
    """The chosen inputs, and their values for a text."""

    def __init__(self, chosen: list[bytes]):
        self.place = {name: i for i, name in enumerate(chosen)}
        self.of_word: dict[bytes, list[int]] = {}

    def values(self, text: str | None) -> np.ndarray:
        words = plain_words(text)
        counts = np.zeros(len(self.place))
        if len(self.of_word) > _REMEMBERED:
            self.of_word.clear()
        for word, n in Counter(words).items():
            places = self.of_word.get(word)
            if places is None:
                places = self.of_word[word] = [self.place[x] for x in _inputs_of(word) if x in self.place]
            for i in places:
                counts[i] += n
        return np.minimum(2.0, np.sqrt(60 * counts / max(len(words), 1)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 150) -> np.ndarray:
    """Weights, the constant last, of a ridge-penalised logistic regression, by accelerated
    gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = ahead = np.zeros(x.shape[1])
    if not len(y):
        return weights
    step = len(y) / (0.25 * np.linalg.norm(x.T @ x, 2) + penalty)
    for i in range(steps):
        gradient = (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) + penalty * ahead) / len(y)
        moved = ahead - step * gradient
        ahead = moved + i / (i + 3) * (moved - weights)
        weights = moved
    return weights


def predict_logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


@dataclass
class Chain:
    """Fitted models in order, and the probability from which each category is assigned."""

    chosen: list[bytes]
    models: list[np.ndarray]
    cuts: list[float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        for weights in self.models:
            x = np.column_stack([x, predict_logistic(x, weights)])
        return x[:, len(self.chosen) :]


def fit_chain(chosen: list[bytes], x: np.ndarray, labels: np.ndarray) -> Chain:
    """Fits one model per column of `labels` (1, 0, or not a number where unknown)."""
    fold = np.arange(len(x)) % FOLDS
    models, cuts = [], []
    for y in labels.T:
        known = ~np.isnan(y)
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            learnt = known & (fold != k)
            unseen[fold == k] = predict_logistic(x[fold == k], fit_logistic(x[learnt], y[learnt]))
        models.append(fit_logistic(x[known], y[known]))
        clean = unseen[known & (y == 0)]
        cuts.append(float(np.clip(np.quantile(clean, 1 - FALSE_ALARMS), 0.25, 0.5)) if len(clean) else 0.5)
        x = np.column_stack([x, unseen])
    return Chain(chosen, models, cuts)


def _choose_inputs(sample: DataFrame, n_categories: int) -> list[bytes]:
    """For each category, the inputs found in more of its documents than in others whose
    presence tells most about it (log likelihood ratio)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in range(n_categories + 1)]
        for batch in batches:
            for text, labels in zip(batch.column("text").to_pylist(), batch.column("labels").to_pylist(), strict=True):
                names = {x for word in set(plain_words(text)) for x in _inputs_of(word)}
                for counter, label in zip(seen, [1, *labels], strict=True):
                    if label:
                        counter.update(names)
        counts = [pa.array([c[x] for x in seen[0]], pa.int64()) for c in seen]
        yield pa.RecordBatch.from_arrays([pa.array(list(seen[0]), pa.binary()), *counts], ["input", "n", *(f"n{i}" for i in range(n_categories))])

    columns = ", ".join(f"n{i} long" for i in range(n_categories))
    counted = sample.mapInArrow(count, f"input binary, n long, {columns}")
    counted = counted.groupBy("input").agg(*(F.sum(c).alias(c) for c in counted.columns[1:])).where("n >= 3")
    counted = stored(counted, "text-inputs")
    totals = sample.agg(F.count("*"), *(F.coalesce(F.sum(F.col("labels")[i]), F.lit(0.0)) for i in range(n_categories))).first()
    chosen: dict[bytes, None] = {}
    for i, n_in in enumerate(totals[1:]):
        inside, outside = (F.col(f"n{i}") + 0.5) / (n_in + 1), (F.col("n") - F.col(f"n{i}") + 0.5) / (totals[0] - n_in + 1)
        tells = F.col(f"n{i}") * F.log(inside / outside) + (n_in - F.col(f"n{i}")) * F.log((1 - F.least(inside, F.lit(0.999))) / (1 - F.least(outside, F.lit(0.999))))
        best = counted.where(inside > outside).orderBy(tells.desc(), "input").limit(INPUTS)
        chosen.update(dict.fromkeys(bytes(r[0]) for r in best.select("input").collect()))
    return list(chosen)


def train(docs: DataFrame, labels: DataFrame, categories: list[Column], sample: int = SAMPLE) -> Chain:
    """Fits the chain on the texts of `docs` (doc_id, text) that `labels` (doc_id) labels;
    `categories` are conditions on the columns of `labels`, null where a label is missing.
    Of more than `sample` labelled documents, a fixed pseudo-random choice is used."""
    marks = F.array(*[c.cast("double") for c in categories]).alias("labels")
    picked = labels.where("doc_id IS NOT NULL").select("doc_id", marks)
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "labels"), "labelled")
    chosen = _choose_inputs(texts, len(categories))

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = Inputs(chosen)
        for batch in batches:
            values = [inputs.values(t.as_py()).astype(np.float32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float32())), batch.column("labels")], ["x", "labels"])

    rows = texts.mapInArrow(table, "x array<float>, labels array<double>").toArrow()
    x, y = (
        rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, n)
        for c, n in (("x", len(chosen)), ("labels", len(categories)))
    )
    order = np.lexsort([*x.T[:8], *y.T]) if len(x) else []
    return fit_chain(chosen, x[order], y[order])


def score_documents(docs: DataFrame, chain: Chain, names: list[str]) -> DataFrame:
    """doc_id, and for each category its probability `p_<name>` and whether the document
    belongs to it (`<name>`). A null or empty text has no inputs and belongs to none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", *(f"p_{n}" for n in names), *names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = Inputs(chain.chosen)
        for batch in batches:
            if batch.num_rows:
                p = _probabilities(chain, inputs, batch.column("text"))
                assigned = p > np.array(chain.cuts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, p.T), *map(pa.array, assigned.T)], columns)

    schema = [f"doc_id {kind}", *(f"p_{n} double" for n in names), *(f"{n} boolean" for n in names)]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(schema))


def _probabilities(chain: Chain, inputs: Inputs, texts: pa.Array) -> np.ndarray:
    x = np.array([inputs.values(t.as_py()) for t in texts]).reshape(len(texts), len(chain.chosen))
    return chain.predict(x) * x.any(axis=1)[:, None]


def drop_last_category(docs: DataFrame, chain: Chain) -> DataFrame:
    """The rows of `docs` outside the chain's last category, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = Inputs(chain.chosen)
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_probabilities(chain, inputs, batch.column(at))[:, -1] <= chain.cuts[-1]))

    return docs.mapInArrow(run, docs.schema)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for a table of labels with `quality` and `toxic` (1 or 0): whether a text is
    junk, then whether it is toxic."""
    return train(docs, labels, [F.col("quality") == 0, F.col("toxic") == 1])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and verdicts, junk and toxic, for all documents."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, train_on_labels(docs, read_table(spark, folder, "labels")), ["junk", "toxic"])
