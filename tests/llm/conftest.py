from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def prose():
    """Makes reproducible sentences of invented words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]

    def make(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Turns texts, or (doc_id, text, source), into a table of documents with columns named
    like those the operations add."""

    def make(*rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        table = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS)
        return table.selectExpr("*", "7 AS size", "'x' AS node", "1 AS key", "2 AS n", "'y' AS word", "3 AS target")

    return make
