"""Schema drift merges and extended-JSON line parsing on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.drift import SchemaConflict, merge_batches
from tidemark.sources import dump


def test_merge_adds_columns_fills_declared_and_widens(spark):
    a = spark.createDataFrame([("k1", 1, ("ios", 5))], "_id string, type int, device struct<os:string,build:int>")
    b = spark.createDataFrame([("k2", 7000000000, ("android", 9, 2))], "_id string, type bigint, device struct<os:string,build:bigint,w:int>")
    c = spark.createDataFrame([("k3", None)], "_id string, rating decimal(4,2)")
    declared = StructType([StructField("_id", StringType()), StructField("name", StringType())])
    merged = merge_batches([a, b, c], declared)
    assert merged.schema["type"].dataType == LongType()
    assert merged.schema["device"].dataType.simpleString() == "struct<os:string,build:bigint,w:int>"
    assert merged.columns == ["_id", "name", "type", "device", "rating"]
    rows = {r["_id"]: r for r in merged.collect()}
    assert rows["k1"]["name"] is None and rows["k1"]["device"]["w"] is None
    assert rows["k2"]["type"] == 7000000000
    assert rows["k3"]["type"] is None


def test_merge_rejects_type_conflicts(spark):
    a = spark.createDataFrame([("k1", 1)], "_id string, type int")
    b = spark.createDataFrame([("k2", "0")], "_id string, type string")
    with pytest.raises(SchemaConflict, match="type: int vs string"):
        merge_batches([a, b])


def test_parse_lines_with_wrappers_and_junk(spark):
    # Made-up export lines: wrappers in every form, white space, a blank, a truncated line,
    # a document without a key, and an array.
    lines = [
        (1, ' {"_id":{"$oid":"aa"},"createTime":{"$date":"2024-02-29T03:11:59.123Z"},'
            '"updateTime":{"$date":{"$numberLong":"1709176319123"}},"userId":{"$numberLong":"12"},'
            '"name":"  José ","deleted":false,"device":{"os":"x"}} \n'),
        (2, '{"_id":"plain-id","userId":7,"mobile":null,"_class":"c"}'),
        (3, "   "),
        (4, '{"_id":{"$oid":"bb"},"name":"cut'),
        (5, '{"name":"no key"}'),
        (6, "[1,2,3]"),
        (7, '{"_id":{"$oid":"cc"},"userId":"12","deleted":"true","reportTime":{"$date":1709176319000}}'),
    ]
    df = spark.createDataFrame(lines, "line_id long, body string")
    rows = {r["line_id"]: r for r in dump.parse_documents(df).collect()}
    assert set(rows) == {1, 2, 7}
    one = rows[1]
    assert one["_id"] == "aa" and one["userId"] == 12 and one["name"] == "  José "
    utc = dt.timezone.utc
    assert one["createTime"].astimezone(utc) == dt.datetime(2024, 2, 29, 3, 11, 59, 123000, tzinfo=utc)
    assert one["updateTime"].astimezone(utc) == dt.datetime(2024, 2, 29, 3, 11, 59, 123000, tzinfo=utc)
    assert rows[2]["_id"] == "plain-id" and rows[2]["userId"] == 7 and rows[2]["mobile"] is None
    assert rows[7]["userId"] is None and rows[7]["deleted"] is None
    assert rows[7]["reportTime"].astimezone(utc) == dt.datetime(2024, 2, 29, 3, 11, 59, tzinfo=utc)
    reasons = {r["line_id"]: r["reason"] for r in dump.quarantine(df).collect()}
    assert reasons == {3: "blank", 4: "not_json", 5: "no_id", 6: "not_object"}


def test_field_types_count_documents(spark):
    lines = [
        (1, "a", '{"_id":{"$oid":"x"},"type":1,"r":{"$numberDecimal":"1.5"},"f":1.5,"z":null,"s":[1]}'),
        (2, "a", '{"_id":"y","type":{"$numberInt":"1"},"t":{"$date":"2024-01-01T00:00:00Z"},"o":{"k":1}}'),
        (3, "a", '{"_id":"z","type":"1","b":true,"n":{"$numberLong":"5"}}'),
        (4, "a", "not json"),
    ]
    df = spark.createDataFrame(lines, "line_id long, coll string, body string")
    got = {(r["field"], r["type"]): r["n_docs"] for r in dump.infer_fields(df).collect()}
    assert got == {
        ("_id", "objectid"): 1, ("_id", "string"): 2, ("type", "bigint"): 1, ("type", "int"): 1,
        ("type", "string"): 1, ("r", "decimal"): 1, ("f", "double"): 1, ("z", "null"): 1, ("s", "array"): 1,
        ("t", "timestamp"): 1, ("o", "struct"): 1, ("b", "boolean"): 1, ("n", "bigint"): 1,
    }
