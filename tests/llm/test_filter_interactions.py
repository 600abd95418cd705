"""Every order of the filters, against replaying them one document at a time."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from tidemark.llm import interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text, copied):
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None, "E": copied,
    }
    return {letter for letter, fails in checks.items() if fails}


def test_every_order_equals_a_replay(spark, documents, prose):
    long, varied = prose(150, 1), " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "short", long, long, long.upper(), varied, varied + " #", varied.upper(), varied, "é" * 9 + "A", "é" * 10 + "AB", "a b\x0bc", prose(60_000, 2)]
    docs = documents(*texts, (3, varied, "a"), (None, varied, "a")).selectExpr("* EXCEPT (lang)", "IF(doc_id % 3 = 0, NULL, 'en') AS lang")
    rows = [(r.doc_id, r.lang or "", r.text or "") for r in docs.collect()]
    labels = {0: (0, 1), 3: (1, 0), 4: (1, 1), 7: (1, 0), 12: (1, None)}
    table = spark.createDataFrame([(i, *q) for i, q in labels.items()] + [(4, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")

    smallest = {}
    for i, _, text in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    marked = [(part, failed(text, i is not None and smallest[text] < i), *labels.get(i, (0, 0))) for i, part, text in rows]
    expected, by_filter = {}, Counter()
    for part in ("", "en"):
        mine = [x[1:] for x in marked if x[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                before = set(order[:step])
                removed = [x for x in mine if letter in x[0] and not x[0] & before]
                kept = sum(not x[0] & {*before, letter} for x in mine)
                redundant = sum(letter in x[0] and bool(x[0] & before) for x in mine)
                lost = [sum(x[k] == 1 for x in removed) for k in (1, 2)]
                expected[part, order, step + 1] = [kept, len(removed), redundant, sum(x[0] == {letter} for x in mine), *lost]
                by_filter[part, letter] += len(removed)

    got = interactions.audit_orders(interactions.count_cells(interactions.find_failures(docs), table)).collect()
    assert len(got) == len(expected) == 1200
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == by_filter[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark, documents):
    failures = interactions.find_failures(documents("x").limit(0))
    assert interactions.audit_orders(interactions.count_cells(failures, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
