"""Finding the shape of exported documents, nested fields included, and loading them by it.

Documents of one collection need not agree: fields come and go, and one field can hold values of
several types. `find_shapes` counts, for every path that occurs, the documents with each type of
value. A `Field` tree is made from those counts, either by keeping mixed values as text
(`as_text`) or by the commonest type (`by_majority`), and `typed_rows` reads all documents into
columns of that tree. A value that does not fit its column is never dropped: it is listed in the
row's `_rejected`, with its path, its text and the reason.

Extended-JSON wrappers such as `{"$date": ...}` are single values.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Code of this module runs inside Python tasks; pickle it by value so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRAPPERS = {"$oid": "objectid", "$date": "timestamp", "$numberInt": "int", "$numberLong": "bigint", "$numberDecimal": "decimal"}
# Number types from narrow to wide; each holds those before it.
NUMBERS = ("int", "bigint", "decimal", "double")
COLUMN_TYPES = {
    "objectid": "string", "null": "string", "string": "string", "boolean": "boolean", "timestamp": "timestamp",
    "int": "int", "bigint": "bigint", "decimal": "decimal(38,18)", "double": "double",
}
KINDS = (*COLUMN_TYPES, "array", "struct")

# Shapes a task counts before it hands them on; only documents of very many shapes reach it.
SHAPES_AT_ONCE = 100_000


class Whole(str):
    """A whole number as written."""


class Real(str):
    """A number with a fraction or an exponent, as written."""


def no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON value")


def read_document(body: str | None) -> tuple[dict | None, str | None]:
    """The document on an export line, or why there is none: blank, not_json or not_object."""
    if not (body or "").strip():
        return None, "blank"
    try:
        value = json.loads(body.strip(), parse_int=Whole, parse_float=Real, parse_constant=no_number)
    except (ValueError, RecursionError):
        return None, "not_json"
    return (value, None) if isinstance(value, dict) else (None, "not_object")


def kind_of(value: object) -> str:
    if isinstance(value, dict):
        return WRAPPERS.get(next(iter(value), ""), "struct")
    kinds = ((Whole, "bigint"), (Real, "double"), (str, "string"), (bool, "boolean"), (list, "array"))
    return next((kind for cls, kind in kinds if isinstance(value, cls)), "null")


# A path is a tuple of field names; an empty name stands for the elements of an array.
Path = tuple[str | None, ...]


def paths_of(value: object, path: Path = ()) -> Iterator[tuple[Path, str]]:
    """Every path in a document and the type of the value there."""
    kind = kind_of(value)
    if path:
        yield path, kind
    if kind == "struct":
        for name, inner in value.items():
            yield from paths_of(inner, (*path, name))
    elif kind == "array":
        for inner in value:
            yield from paths_of(inner, (*path, None))


def path_text(path: Path) -> str:
    return "".join("[]" if name is None else f".{name}" for name in path).removeprefix(".")


def find_shapes(lines: DataFrame, group: str, body: str = "body") -> DataFrame:
    """(group, path, n_docs, <type>...): per path, the documents that have it, and those where it
    holds each of `KINDS`. Lines without a document are skipped.

    Tasks count equal shapes before the shuffle, which so carries shapes, not documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            keys = list(seen)
            columns = [[k[0] for k in keys], [list(k[1]) for k in keys], [sorted(k[2]) for k in keys], list(seen.values())]
            seen.clear()
            types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [group, "path", "kinds", "n"])

        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kinds: dict[Path, set[str]] = {}
                for path, kind in paths_of(read_document(text)[0] or {}):
                    kinds.setdefault(path, set()).add(kind)
                seen.update((name, path, frozenset(found)) for path, found in kinds.items())
                if len(seen) > SHAPES_AT_ONCE:
                    yield counted()
        yield counted()

    shapes = lines.select(F.col(group).cast("string"), body).mapInArrow(count, f"`{group}` string, path array<string>, kinds array<string>, n long")
    having = [F.sum(F.when(F.array_contains("kinds", k), F.col("n")).otherwise(0)).alias(k) for k in KINDS]
    return shapes.groupBy(group, "path").agg(F.sum("n").alias("n_docs"), *having)


@dataclass
class Field:
    """A field's type, how many documents have it, and the fields or elements below it."""

    kind: str
    n_docs: int = 0
    below: dict[str | None, Field] = field(default_factory=dict)

    def column_type(self) -> str:
        """Its type in a table. An object or array that is always empty is kept as text."""
        if self.kind == "array":
            return f"array<{self.below[None].column_type()}>" if self.below else "string"
        if self.kind == "struct":
            inner = ",".join(f"`{name.replace('`', '``')}`:{f.column_type()}" for name, f in zip(self.column_names(), self.below.values(), strict=True))
            return f"struct<{inner}>" if inner else "string"
        return COLUMN_TYPES[self.kind]

    def column_names(self) -> list[str]:
        """Names of the fields below, told apart where they differ in case only."""
        taken: set[str] = set()
        for name in self.below:
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            yield name

    def listed(self, path: Path = ()) -> Iterator[tuple[str, str, int]]:
        """(path, type, n_docs) of all fields below."""
        for name, f in self.below.items():
            yield path_text((*path, name)), f.kind, f.n_docs
            yield from f.listed((*path, name))


def widest(kinds: Iterable[str]) -> str | None:
    """The type that holds values of all given ones without turning them into text, if any."""
    found = set(kinds) - {"null"}
    if found <= set(NUMBERS):
        return max(found, key=NUMBERS.index, default="null")
    return found.pop() if len(found) == 1 else None


def as_text(counts: dict[str, int]) -> str:
    """Text for a field whose values have no type in common."""
    return widest(counts) or "string"


def by_majority(counts: dict[str, int]) -> str:
    """The type of most documents, numbers taken together; the first by name if equal."""
    families: Counter = Counter()
    for kind, n in counts.items():
        families["number" if kind in NUMBERS else kind] += n * (kind != "null")
    best = min(families, key=lambda f: (-families[f], f))
    return widest(k for k in counts if (k in NUMBERS if best == "number" else k == best))


def build_tree(shapes: Iterable[tuple[Path, int, dict[str, int]]], resolve: Callable[[dict[str, int]], str]) -> Field:
    """The fields of (path, n_docs, documents by type), in order of their names. What lies below a
    field that is neither an object nor an array in the end is left out."""
    root = Field("struct")
    for path, n_docs, counts in sorted(shapes, key=lambda s: [(name is not None, name or "") for name in s[0]]):
        parent = root
        for name in path[:-1]:
            parent = parent.below.get(name) if parent else None
        if parent and parent.kind == ("array" if path[-1] is None else "struct"):
            parent.below[path[-1]] = Field(resolve({k: n for k, n in counts.items() if n}), n_docs)
    return root


def build_trees(shapes: DataFrame, group: str, resolve: Callable[[dict[str, int]], str]) -> dict[str | None, Field]:
    """A tree per group. Its paths become the columns of one table, so they fit on the driver."""
    by_group: dict[str | None, list] = {}
    for row in shapes.collect():
        by_group.setdefault(row[group], []).append((tuple(row["path"]), row["n_docs"], {k: row[k] for k in KINDS}))
    return {name: build_tree(found, resolve) for name, found in sorted(by_group.items(), key=lambda g: g[0] or "")}


def written(value: object, plain: bool = True) -> str:
    """A value as text: texts and wrapped scalars without quotes, all else as JSON."""
    if isinstance(value, (Whole, Real)) or (plain and isinstance(value, str)):
        return str(value)
    if isinstance(value, dict):
        if plain and kind_of(value) != "struct" and isinstance(inner := next(iter(value.values())), (str, dict)):
            return written(inner)
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{written(v, False)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(written(v, False) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def read_instant(value: object) -> datetime:
    if isinstance(value, dict):
        value = Whole(value["$numberLong"])
    if isinstance(value, Whole):
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=int(value))
    found = datetime.fromisoformat(value)
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def read_scalar(value: object, kind: str) -> object:
    """A value as its column's type; raises where it does not fit."""
    if kind in ("string", "objectid"):
        return written(value)
    inner = next(iter(value.values())) if isinstance(value, dict) else value
    if kind == "timestamp":
        return read_instant(inner)
    if kind in ("int", "bigint"):
        number, bits = int(inner), 31 if kind == "int" else 63
        if not -(1 << bits) <= number < 1 << bits:
            raise OverflowError
        return number
    if kind == "decimal":
        number = Decimal(inner)
        if not number.is_finite() or abs(number) >= 10**20 or number != round(number, 18):
            raise OverflowError
        return number
    return float(inner) if kind == "double" else inner


def conform(value: object, to: Field, path: Path, rejected: list[dict]) -> object:
    """`value` in the type of a field. What does not fit becomes null and is noted."""
    kind = kind_of(value)
    if kind == "null":
        return None
    if to.kind in ("struct", "array") and not to.below and kind == to.kind:
        return written(value)
    if to.kind == kind == "struct":
        return {c: conform(value.get(n), f, (*path, n), rejected) for c, (n, f) in zip(to.column_names(), to.below.items(), strict=True)}
    if to.kind == kind == "array":
        return [conform(v, to.below[None], (*path, None), rejected) for v in value]
    reason = "type"
    if to.kind == "string" or widest((kind, to.kind)) == to.kind:
        try:
            return read_scalar(value, to.kind)
        except (ValueError, OverflowError, InvalidOperation, KeyError, TypeError):
            reason = "unreadable"
    rejected.append({"path": path_text(path), "reason": reason, "expected": to.kind, "found": kind, "text": written(value)})
    return None


REJECTED = "array<struct<path:string,reason:string,expected:string,found:string,text:string>>"


def typed_rows(lines: DataFrame, tree: Field, keep: list[str], body: str = "body") -> DataFrame:
    """The documents of `lines` as rows: the `keep` columns of their line, a column per field of
    `tree`, and `_rejected`. Lines without a document are skipped."""
    kept = [f"`{c}`:{lines.schema[c].dataType.simpleString()}" for c in keep]
    schema: StructType = _parse_datatype_string(f"struct<{','.join(kept)}{',' if kept else ''}_document:{tree.column_type()},_rejected:{REJECTED}>")
    types = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(len(keep)).to_pylist()):
                document, rejected = read_document(text)[0], []
                if document is not None:
                    rows.append((at, conform(document, tree, (), rejected), rejected))
            if rows:
                at, documents, rejected = zip(*rows, strict=True)
                columns = [batch.column(i).take(pa.array(at)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(documents, types.field("_document").type), pa.array(rejected, types.field("_rejected").type)], types.names)

    return lines.select(*keep, body).mapInArrow(read, schema).select(*keep, "_document.*", "_rejected")


def unusable_lines(lines: DataFrame, key: str, body: str = "body") -> DataFrame:
    """(key, reason) of the lines without a document."""
    kind = lines.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = pa.array([read_document(text)[1] for text in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), reasons], [key, "reason"]).filter(reasons.is_valid())

    return lines.select(key, body).mapInArrow(judge, f"`{key}` {kind}, reason string")
