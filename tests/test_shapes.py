"""Shapes of made-up and of exported documents, and loading documents whose shapes differ."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.jobs import dumps
from tidemark.sources import shapes

SCALARS = {"$oid": "objectid", "$date": "timestamp", "$numberInt": "int", "$numberLong": "bigint", "$numberDecimal": "decimal"}


def plain_schema(bodies):
    """{path: (type, n_docs)} by following every document from the top, one path at a time."""
    types, docs = defaultdict(set), defaultdict(set)

    def visit(n, path, value):
        if isinstance(value, dict) and value and next(iter(value)) in SCALARS:
            kind = SCALARS[next(iter(value))]
        else:
            kind = {dict: "struct", list: "array", str: "string", bool: "boolean", int: "bigint", float: "double"}.get(type(value), "null")
        if path:
            types[path].add(kind)
            docs[path].add(n)
        if kind == "struct":
            for name, inner in value.items():
                visit(n, f"{path}.{name}" if path else name, inner)
        if kind == "array":
            for inner in value:
                visit(n, path + "[]", inner)

    for n, body in enumerate(bodies):
        try:
            value = json.loads(body.strip())
        except ValueError:
            continue
        if isinstance(value, dict):
            visit(n, "", value)
    found = {}
    for path, kinds in types.items():
        kinds = kinds - {"null"} or {"null"}
        wide = next((t for t in ("double", "decimal", "bigint", "int") if t in kinds), None)
        found[path] = kinds.pop() if len(kinds) == 1 else wide if kinds <= {"int", "bigint", "decimal", "double"} else "string"
    text = [p for p, kind in found.items() if kind == "string"]
    return {p: (kind, len(docs[p])) for p, kind in found.items() if not any(p.startswith((t + ".", t + "[]")) for t in text)}


ODD_BODIES = [
    '{"a":1,"b":{"c":[{"d":1},{"d":2.5,"e":null}]},"m":{"x":1},"E":1,"e":2,"big":99999999999999999999}',
    ' {"a":{"$numberLong":"7"},"b":{"c":[]},"m":[1],"o":{},"l":[],"n":null} \n', '{"a":null,"b":null,"m":"text","o":{},"t":{"$date":{"$numberLong":"1500"}}}',
    '{"r":{"$numberDecimal":"1.50"},"t":{"$date":"2024-02-30T00:00:00Z"},"a b.c":true}', '{"r":3,"cut', "", "[1]", "{} {}", '{"x":NaN}', "{}",
]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_path_of_the_exports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lines = pq.read_table(f"{folder}/doc_dump.parquet").to_pylist()
    expected = {(c, p): t for c in {r["coll"] for r in lines} for p, t in plain_schema(r["body"] for r in lines if r["coll"] == c).items()}
    assert {(r.coll, r.path): (r.type, r.n_docs) for r in dumps.load_document_dump(spark, folder).collect()} == expected


def test_odd_documents(spark, workdir):
    random.Random(3).shuffle(bodies := list(enumerate(ODD_BODIES)))
    spark.createDataFrame([(i, "x", b) for i, b in bodies], "line_id long, coll string, body string").repartition(3).write.parquet(f"{workdir}/doc_dump.parquet")
    found = dumps.load_document_dump(spark, workdir, f"{workdir}/out")
    assert {r.path: (r.type, r.n_docs) for r in found.collect()} == plain_schema(b for b in ODD_BODIES if "NaN" not in b)
    assert {tuple(r) for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()} == {
        (4, "not_json"), (5, "blank"), (6, "not_object"), (7, "not_json"), (8, "not_json"),
    }
    rows = {r.line_id: r.asDict(recursive=True) for r in spark.read.parquet(f"{workdir}/out/tables/coll=x").collect()}
    assert set(rows) == {0, 1, 2, 3, 9}
    assert rows[0]["b"] == {"c": [{"d": 1.0, "e": None}, {"d": 2.5, "e": None}]} and (rows[0]["E"], rows[0]["e_"]) == (1, 2)
    assert [rows[i]["m"] for i in range(3)] == ['{"x":1}', "[1]", "text"] and rows[1]["o"] == "{}" and rows[1]["l"] == "[]"
    assert rows[2]["t"].astimezone(dt.timezone.utc) == dt.datetime(1970, 1, 1, 0, 0, 1, 500_000, dt.timezone.utc)
    assert rows[3]["r"] == decimal.Decimal("1.5") and rows[3]["a b.c"] is True
    # Values that no column can hold stay readable.
    assert [(r["path"], r["reason"], r["text"]) for i in (0, 3) for r in rows[i]["_rejected"]] == [
        ("big", "unreadable", "99999999999999999999"), ("t", "unreadable", "2024-02-30T00:00:00Z"),
    ]


def test_drifting_batches_become_one_table(spark, workdir, small):
    spark.read.parquet(f"{small}/sync_specs.parquet").write.parquet(f"{workdir}/sync_specs.parquet")
    bodies = [
        (1, 1, '{"_id":{"$oid":"a"},"size":5,"maker":{"name":"x"}}'),
        (2, 1, '{"_id":{"$oid":"b"},"size":5000000000,"maker":{"name":"y","land":"z"}}'),
        (3, 2, '{"_id":{"$oid":"c"},"size":"big","maker":"w","added":[1,"2"]}'),
        (3, 2, '{"_id":{"$oid":"c"},"added":[3]}'),
        (4, 2, "broken"),
    ]
    spark.createDataFrame(bodies, "doc_no long, batch_id long, body string").write.parquet(f"{workdir}/app_exports.parquet")
    merged = dumps.reconcile_schema_drift(spark, workdir)
    assert merged.selectExpr("size", "maker", "added", "createTime").schema.simpleString() == (
        "struct<size:bigint,maker:struct<land:string,name:string>,added:array<bigint>,createTime:timestamp>"
    )
    rows = sorted((r.asDict(recursive=True) for r in merged.collect()), key=lambda r: (r["doc_no"], r["size"] is None, r["added"] == [3]))
    assert [(r["_id"], r["size"], r["maker"], r["added"], r["createTime"]) for r in rows] == [
        ("a", 5, {"land": None, "name": "x"}, None, None), ("b", 5000000000, {"land": "z", "name": "y"}, None, None),
        ("c", None, None, [1, None], None), ("c", None, None, [3], None),
    ]
    assert [(r["path"], r["reason"], r["expected"], r["found"], r["text"]) for r in rows[2]["_rejected"]] == [
        ("added[]", "type", "bigint", "string", "2"), ("maker", "type", "struct", "string", "w"), ("size", "type", "bigint", "string", "big"),
    ]


def test_all_exported_app_documents_are_kept(spark, medium):
    merged = dumps.reconcile_schema_drift(spark, medium)
    lines = pq.read_table(f"{medium}/app_exports.parquet").to_pylist()
    got = {r.doc_no: r.asDict(recursive=True) for r in merged.collect()}
    assert set(got) == {r["doc_no"] for r in lines}
    for line in lines:
        row, document = got[line["doc_no"]], json.loads(line["body"])
        rejected = {r["path"]: r["text"] for r in row["_rejected"]}
        for name in ("appName", "source", "type", "versionCode", "channel"):
            assert str(row[name]) == str(document.get(name)) or rejected[name] == document[name]
