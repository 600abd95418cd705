"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn. A parser for that grammar reads the turns of a damaged one and, where they do not fit,
tries every edit: delete a turn, give it another role, or insert an empty one. All attempts share
one graph-structured stack, in which equal stack tops are merged into the cheapest; of equally
cheap ones, the one whose edits come first in the alphabet stays.

A conversation can be longer than a task can hold. Turns are sorted into stretches, each stretch
is parsed from every stack top it might begin with, and the few results per stretch are then
chained, which tells where every stretch of the cheapest repair begins and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# A turn that breaks off costs this much more where it stays.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

# Stack tops after reducing finished pairs: nothing read yet, a system turn, a question without
# its answer, or complete pairs. `SHIFTS` says which role each of them can take next.
START, SYSTEM, ASKED, ANSWERED = TOPS = range(4)
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
# Turns to insert at the end of a conversation that stops with this top.
MISSING = {START: 0, SYSTEM: 2, ASKED: 1, ANSWERED: 0}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SOUND_PAIRS = ("su", "ua", "au")
_SPACES = " \t\n\x0b\x0c\r"

Move = tuple[int, int, int, object]


def next_role(top: int) -> str:
    """The role other than system that may follow, as its initial."""
    return "a" if top == ASKED else "u"


def moves_for(initial: str, fault: str | None) -> list[Move]:
    """Ways past one turn: (top before, top after, cost, edits), the best one for each pair of
    tops. The edits are any insertions before the turn and then what happens to it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in TOPS:
        top = before
        for inserted in range(3):
            ways = [(top, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((SHIFTS[top, next_role(top)], REROLE))
                if (top, initial) in SHIFTS:
                    ways.append((SHIFTS[top, initial], KEEP))
            for after, edit in ways:
                extra = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                way = (inserted * COSTS[INSERT] + COSTS[edit] + extra, INSERT * inserted + edit)
                best[before, after] = min(way, best.get((before, after), way))
            top = SHIFTS[top, next_role(top)]
    return [(*tops, *way) for tops, way in best.items()]


def extend(stack: dict[int, tuple[int, int]], moves: Iterable[Move]) -> tuple[dict, dict]:
    """The stack's tops after one more step, and for each the (top before, edits) it came from.

    A top has its cost and the rank of its edits among those of all tops. As every step's edits
    end in one that is no insertion, none of them begins with another, and comparing step by step
    is comparing the whole text of the edits.
    """
    best: dict[int, tuple] = {}
    for before, after, cost, edits in moves:
        if before in stack:
            way = (stack[before][0] + cost, stack[before][1], edits, before)
            if after not in best or way < best[after]:
                best[after] = way
    ranked = sorted(best, key=lambda top: best[top][1:3])
    return {top: (best[top][0], rank) for rank, top in enumerate(ranked)}, {top: (way[3], way[2]) for top, way in best.items()}


class Stretch:
    """The parse of successive turns from one stack top. Links back take a byte per top."""

    MOVES = {(i, f): moves_for(i, f) for i in "sua?" for f in (None, BLANK, DUPLICATE, TRUNCATED)}
    EDITS = [INSERT * n + e for n in range(3) for e in (KEEP, REROLE, DELETE)]

    def __init__(self, top: int, linked: bool = True):
        self.stack = {top: (0, 0)}
        self.links = bytearray() if linked else None

    def read(self, initial: str, fault: str | None) -> None:
        self.stack, links = extend(self.stack, self.MOVES[initial if initial in ("s", "u", "a") else "?", fault])
        if self.links is not None:
            self.links += bytes(links[t][0] * 16 + self.EDITS.index(links[t][1]) if t in links else 255 for t in TOPS)

    def edits(self, top: int) -> list[str]:
        """The edits of each turn on the way to a top."""
        found = []
        for at in range(len(self.links) - len(TOPS), -1, -len(TOPS)):
            top, edit = divmod(self.links[at + top], 16)
            found.append(self.EDITS[edit])
        return found[::-1]


def route_through(stretches: list[list[Move]]) -> list[tuple[int, int]]:
    """The (first, last) stack top of each stretch of the cheapest repair, given the moves that
    each stretch allows as a whole."""
    stack, links = {START: (0, 0)}, []
    for moves in stretches:
        stack, back = extend(stack, moves)
        links.append(back)
    top = min(stack, key=lambda t: (stack[t][0] + MISSING[t] * COSTS[INSERT], stack[t][1]))
    route = []
    for back in reversed(links):
        route.append((back[top][0], top))
        top = back[top][0]
    return route[::-1]


def stream(results: Callable[[Iterator[tuple]], Iterator[tuple]], kept: list[int], fields: list[tuple[str, pa.DataType]]):
    """A function for `mapInArrow` that passes a partition's rows through `results`, a few
    thousand at a time. The first result columns have the types of the `kept` input columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([*(first.schema.field(i) for i in kept), *fields])
            found = results(row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            while part := list(islice(found, 5_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)

    return run


def place_turns(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) with `place`, their order: by turn, nulls first, equal
    ones by role and text. `stretch` numbers the partitions they were sorted into, over which
    long conversations and repeated rows are spread."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    placed = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("place", F.monotonically_increasing_id()).withColumn("stretch", F.shiftright("place", 33)).drop("row")


def find_faults(placed: DataFrame) -> DataFrame:
    """(conv_id, stretch, place, initial, fault) of placed turns: the first that applies of blank,
    duplicate (role and text as in an earlier turn) and truncated (no mark ends it), or null."""
    rows = placed.withColumn("digest", F.sha2("text", 256))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    said = F.rtrim("text", F.lit(_SPACES))
    fault = (
        F.when(said == "", BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED)
    )
    return rows.join(first, ["conv_id", "place"], "left").select("conv_id", "stretch", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order of `place` and `part`: (conv_id, turn,
    place, part, edit, role, text, initial, fault).

    `edit` is K, R, D or I; role and text are those after the edit, also of deleted turns, and the
    turns left make up the repaired conversation. `initial` and `fault` describe the turn as it
    was and are null for insertions. Null roles and texts are empty, repeated rows are duplicates,
    turns without a conv_id are left out, other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    placed = stored(place_turns(turns), "placed-turns")
    marked = stored(find_faults(placed), "turn-faults")

    def parse(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0, 1)):
            starts = [Stretch(top, linked=False) for top in TOPS]
            for *_, initial, fault in group:
                for parsed in starts:
                    parsed.read(initial, fault)
            yield *key, [[top, last, *way] for top, parsed in enumerate(starts) for last, way in parsed.stack.items()]

    def connect(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            _, stretches, moves = zip(*group, strict=True)
            for stretch, tops in zip(stretches, route_through(moves), strict=True):
                yield conv_id, stretch, *tops, stretch == stretches[-1]

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), group in groupby(rows, itemgetter(0, 1)):
            *_, top, last, ends = next(group)
            parsed, turns = Stretch(top), []
            for _, _, place, initial, fault, *_ in group:
                parsed.read(initial, fault)
                turns.append((place, initial))
            edits = parsed.edits(last)
            if ends:
                edits[-1] += INSERT * MISSING[last]
            for (place, initial), steps in zip(turns, edits, strict=True):
                for part, step in enumerate(steps):
                    role = None if step in (KEEP, DELETE) else next_role(top)
                    top = top if step == DELETE else SHIFTS[top, role or initial]
                    yield conv_id, place, part, step, ROLES.get(role)

    stretch = ["conv_id", "stretch"]
    turns = marked.select(*stretch, "place", "initial", "fault")
    in_order = turns.repartition(*stretch).sortWithinPartitions(*stretch, "place")
    parsed = in_order.mapInArrow(stream(parse, [0, 1], [("moves", pa.list_(pa.list_(pa.int64())))]), f"conv_id {kind}, stretch long, moves array<array<long>>")
    chained = parsed.repartition("conv_id").sortWithinPartitions(*stretch)
    tops = [("top", pa.int32()), ("last_top", pa.int32()), ("ends", pa.bool_())]
    routes = stored(chained.mapInArrow(stream(connect, [0, 1], tops), f"conv_id {kind}, stretch long, top int, last_top int, ends boolean"), "repair-routes")
    # The route comes first in its stretch. A join would do too, but adaptive execution may split
    # its skewed partitions and then leave out the repartitioning by the same columns.
    routed = turns.unionByName(routes, allowMissingColumns=True).repartition(*stretch).sortWithinPartitions(*stretch, F.col("place").asc_nulls_first())
    steps = [("part", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]
    edits = routed.mapInArrow(stream(edit, [0, 2], steps), f"conv_id {kind}, place long, part int, edit string, new_role string")
    inserted = F.col("edit") == INSERT
    return placed.join(marked.drop("stretch"), ["conv_id", "place"]).join(edits, ["conv_id", "place"]).select(
        "conv_id", "turn", "place", "part", "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        *(F.when(~inserted, F.col(c)).alias(c) for c in ("initial", "fault")),
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of `conversations`: what was wrong with it, the cost and the edits of
    its repair, and the digest of the repaired turns.

    `gaps` counts turn numbers missing between the smallest and the largest, `illegal` the
    neighbours whose roles cannot follow each other. A conversation without edits has zeros, no
    edits and the digest of an empty text. A task keeps running digests and the edits' initials
    of the conversation that it is reading, not its turns.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = [c.split()[0] for c in REPORT.split(", ")]

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            faults, audit, digest = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), bytearray(), hashlib.sha256()
            first = last = previous = None
            numbers = illegal = cost = left = 0
            for _, turn, edit, role, text, initial, fault in group:
                audit += edit.encode()
                cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                if edit != DELETE:
                    digest.update((b"\n" if left else b"") + f"{role}:{text}".encode())
                    left += 1
                if edit == INSERT:
                    continue
                if fault:
                    faults[fault] += 1
                illegal += previous is not None and previous + initial not in SOUND_PAIRS
                previous = initial
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    fields = list(zip(names, [pa.int64()] * 6 + [pa.string()] * 2, strict=True))
    reported = in_order.select("conv_id", "turn", "edit", "role", "text", "initial", "fault").mapInArrow(stream(report, [0], fields), f"conv_id {kind}, {REPORT}")
    missing = {**dict.fromkeys(names[:6], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(reported, "conv_id", "left").na.fill(missing)
