"""Repairs against trying every edit, on made-up damaged conversations."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from([None, None, None, *("blank", "duplicate", "truncated")])), max_size=3)


def cheapest(turns):
    """(cost, edits) of the best repair, from all texts of up to two insertions around each turn."""
    found = []
    steps = [[i * "I" + e for i in range(3) for e in "KRD"]] * len(turns) + [["", "I", "II"]]
    for edits in product(*steps):
        roles, cost, at = [""], 0, 0
        for edit in "".join(edits):
            initial, fault = (None, None) if edit == "I" else turns[at]
            at += edit != "I"
            cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit] + (5 if fault == "truncated" and edit in "KR" else 0)
            if edit in "KR" and fault in ("blank", "duplicate"):
                break
            if edit != "D":
                roles = [r + x for r in roles for x in (initial if edit == "K" else "ua")]
        else:
            if any(SOUND.fullmatch(r) for r in roles):
                found.append((cost, "".join(edits)))
    return min(found)


@settings(max_examples=60, deadline=None)
@given(TURNS, st.integers(0, 3))
def test_cheapest_edits(turns, cut):
    """The cheapest edits are found, also where the conversation is parsed in two stretches."""
    stretches = [part for part in (turns[:cut], turns[cut:]) if part]
    moves = []
    for part in stretches:
        starts = [repair.Stretch(top) for top in repair.TOPS]
        for initial, fault in part:
            for parsed in starts:
                parsed.read(initial, fault)
        moves.append([(top, last, *way) for top, parsed in enumerate(starts) for last, way in parsed.stack.items()])
    edits, last = "", repair.START
    for part, (first, last) in zip(stretches, repair.route_through(moves), strict=True):
        parsed = repair.Stretch(first)
        for initial, fault in part:
            parsed.read(initial, fault)
        edits += "".join(parsed.edits(last))
    edits += "I" * repair.MISSING[last]
    assert edits == cheapest(turns)[1]


COLUMNS = "conv_id long, turn long, role string, text string"


def test_faults_and_repaired_turns(spark):
    said = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "user", "Yes."), (1, 4, "user", "Yes."), (1, 5, "assistant", "cut of"),
        (2, None, "user", "Why?"), (2, None, None, "Because. "), (3, 3, "user", None), (3, 9, "tool", " \n"), (None, 1, "user", "Well!"),
    ]
    rows = spark.createDataFrame(said, COLUMNS).selectExpr("*", "1 AS place", "'x' AS edit", "2 AS stretch")
    edits = repair.repair_turns(rows)
    left = defaultdict(list)
    for r in edits.where("edit <> 'D'").orderBy("place", "part").collect():
        left[r.conv_id].append((r.role, r.text))
    assert left == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes.")],
        2: [("user", "Because. "), ("assistant", "Why?")],
    }
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in repair.report_repairs(edits, ids).collect()}
    assert got == {1: (2, 0, 1, 1, 2, 5, "KKRDD"), 2: (0, 0, 0, 0, 1, 2, "RR"), 3: (5, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "")}
    assert repair.repair_turns(rows.limit(0)).count() == 0


def test_a_long_conversation_is_parsed_in_stretches(spark):
    """One conversation over many partitions gives the edits of parsing it in one piece."""
    turns = [(7, i // 3, ("user", "assistant", "tool", "system")[i * i % 11 % 4], f"Turn {i % 900}" + "." * (i % 5 > 0)) for i in range(20_000)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = repair.repair_turns(spark.createDataFrame(turns, COLUMNS))
        rows = edits.orderBy("place", "part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert len({r.place >> 33 for r in rows}) > 4
    whole = repair.Stretch(repair.START)
    for r in rows:
        if r.edit != "I":
            whole.read(r.initial, r.fault)
    last = min(whole.stack, key=lambda t: (whole.stack[t][0] + 5 * repair.MISSING[t], whole.stack[t][1]))
    assert "".join(r.edit for r in rows) == "".join(whole.edits(last)) + "I" * repair.MISSING[last]
    assert SOUND.fullmatch("".join(r.role[0] for r in rows if r.edit != "D"))
