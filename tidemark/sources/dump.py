"""Reading one-line extended-JSON document exports.

An export line is one document as extended JSON: `{"$oid": h}` keys, `{"$date": ISO text}` or
`{"$date": {"$numberLong": millis}}` instants, and `{"$numberInt"}`, `{"$numberLong"}`,
`{"$numberDecimal"}` number wrappers. Lines can be blank, truncated or padded with white space.

Each trimmed line is parsed once into Spark's VARIANT type (`try_parse_json`, null for text
that is not one JSON document), and every field is then read by a declared extraction with a
fixed result type, so nothing is inferred from the data and the work stays inside generated
code. Invalid lines are not dropped silently: `quarantine` returns them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed from both ends of a line (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Declared shape of a contact document read from an export: field and result type.
CONTACT_DUMP_FIELDS = (
    ("createTime", "timestamp"),
    ("updateTime", "timestamp"),
    ("reportTime", "timestamp"),
    ("deleted", "boolean"),
    ("mobile", "string"),
    ("name", "string"),
    ("userId", "bigint"),
    ("_class", "string"),
)


def _path(field: str, *inner: str) -> str:
    return "$" + "".join(f"['{p}']" for p in (field, *inner))


def _kind(v: Column, field: str, *inner: str) -> Column:
    """Type name of the value at a path (`STRING`, `BIGINT`, `OBJECT<...>`, ...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, _path(field, *inner), "variant"))


def parsed_lines(dump: DataFrame, body: str = "body") -> DataFrame:
    """The dump with `_doc`, the trimmed line parsed as a VARIANT (null if not valid JSON)."""
    text = F.regexp_replace(F.col(body), EDGE_SPACE, "")
    return dump.withColumn("_text", text).withColumn("_doc", single_document(F.col("_text")))


def single_document(text: Column) -> Column:
    """The text as a VARIANT, null unless it is exactly one JSON value. The parser alone stops
    after the first value; only one complete value fits both into a list and into a field."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(field, "$.d", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_id(v: Column, field: str = "_id") -> Column:
    """Key text: the hex of `{"$oid": h}` or a plain text value; null for other forms."""
    kind = _kind(v, field)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, _path(field), "string"))
        .when(kind.startswith("OBJECT"), F.try_variant_get(v, _path(field, "$oid"), "string"))
    )


def instant(v: Column, field: str) -> Column:
    """An instant from `{"$date": ISO text}`, `{"$date": {"$numberLong": ms}}` or
    `{"$date": ms}`; null for anything else."""
    kind = _kind(v, field, "$date")
    millis = F.when(
        kind.startswith("OBJECT"), F.try_variant_get(v, _path(field, "$date", "$numberLong"), "string").try_cast("bigint")
    ).when(kind.isin(*INTEGER_TYPES), F.try_variant_get(v, _path(field, "$date"), "bigint"))
    text = F.when(kind == "STRING", F.try_variant_get(v, _path(field, "$date"), "string"))
    return F.coalesce(F.timestamp_millis(millis), F.try_to_timestamp(text))


def long_number(v: Column, field: str) -> Column:
    """A 64-bit integer from a JSON integer, `{"$numberLong": text}` or `{"$numberInt": text}`."""
    kind = _kind(v, field)
    wrapped = F.coalesce(
        F.try_variant_get(v, _path(field, "$numberLong"), "string"),
        F.try_variant_get(v, _path(field, "$numberInt"), "string"),
    )
    return F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(v, _path(field), "bigint")).when(
        kind.startswith("OBJECT"), wrapped.try_cast("bigint")
    )


def plain(v: Column, field: str, type_name: str) -> Column:
    """A value given directly as a JSON string or boolean of the declared type, else null."""
    kind = _kind(v, field)
    expected = {"string": "STRING", "boolean": "BOOLEAN"}[type_name]
    return F.when(kind == expected, F.try_variant_get(v, _path(field), type_name))


def read_field(v: Column, field: str, type_name: str) -> Column:
    if type_name == "timestamp":
        return instant(v, field)
    if type_name == "bigint":
        return long_number(v, field)
    return plain(v, field, type_name)


def line_problem(v: Column, text: Column) -> Column:
    """Why a line cannot be used, or null: blank, not JSON, not an object, no usable key."""
    return (
        F.when(F.length(text) == 0, F.lit("blank"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~is_object(v), F.lit("not_object"))
        .when(object_id(v).isNull(), F.lit("no_id"))
    )


def parse_documents(dump: DataFrame, fields=CONTACT_DUMP_FIELDS) -> DataFrame:
    """Usable lines as typed rows: `line_id`, `_id` and each declared field; unknown fields
    are ignored and missing ones are null."""
    lines = parsed_lines(dump)
    v = F.col("_doc")
    ok = lines.where(line_problem(v, F.col("_text")).isNull())
    return ok.select("line_id", object_id(v).alias("_id"), *[read_field(v, f, t).alias(f) for f, t in fields])


def quarantine(dump: DataFrame) -> DataFrame:
    """Lines that cannot be used, with `line_id` and `reason`."""
    lines = parsed_lines(dump)
    reason = line_problem(F.col("_doc"), F.col("_text"))
    return lines.select("line_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def value_type(v: Column, text: Column) -> Column:
    """Category of a JSON value, reading extended-JSON wrappers as the type they stand for.
    `text` is the value as written, which alone tells `1.0` from `1`."""
    kind = F.schema_of_variant(v)
    wrapper = (
        F.when(kind.startswith("OBJECT<`$oid`"), F.lit("objectid"))
        .when(kind.startswith("OBJECT<`$date`"), F.lit("timestamp"))
        .when(kind.startswith("OBJECT<`$numberInt`"), F.lit("int"))
        .when(kind.startswith("OBJECT<`$numberLong`"), F.lit("bigint"))
        .when(kind.startswith("OBJECT<`$numberDecimal`"), F.lit("decimal"))
    )
    return (
        F.when(kind.startswith("OBJECT"), F.coalesce(wrapper, F.lit("struct")))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") & text.rlike("[.eE]"), F.lit("double"))
        .when(kind.startswith("DECIMAL") & text.rlike("[.eE]"), F.lit("double"))
        .when(kind.isin(*INTEGER_TYPES), F.lit("bigint"))
        .when(kind.startswith("DECIMAL") & kind.endswith(",0)"), F.lit("bigint"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lower(kind))
    )


def infer_fields(dump: DataFrame, group: str = "coll") -> DataFrame:
    """(group, field, type, n_docs): how many documents of each group have each top-level
    field with each value type. Lines that are not one JSON object are skipped.

    Each document is read as a `map<string, variant>` and exploded into its fields; one
    aggregation, partial before the shuffle, counts them, so what crosses the network is
    as small as the set of document shapes."""
    docs = parsed_lines(dump).where(is_object(F.col("_doc")))
    as_map = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    as_text = F.from_json("_text", "map<string,string>").alias("_texts")
    fields = docs.select(group, as_text, F.explode(as_map).alias("field", "_value"))
    kind = value_type(F.col("_value"), F.coalesce(F.try_element_at("_texts", F.col("field")), F.lit("")))
    return (
        fields.groupBy(group, "field", kind.alias("type"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
