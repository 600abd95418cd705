"""Merging batches whose documents drift in shape.

Schemaless sources are typed again for every extract, so two batches of one collection can
disagree: a field appears, disappears, or arrives as a different type. `merge_batches` puts
such batches into one table:

- a column any batch has is kept, in first-seen order after the declared ones;
- a declared column a batch lacks is filled with nulls of its type;
- integer types widen to the widest one seen (and to a declared wider one);
- structs merge field by field and arrays by element, with the same rules;
- a column seen only as null takes the type the others give it;
- any other disagreement is a conflict, and all conflicts are raised together before
  anything is read.

Only schemas are compared on the driver; the rows are cast and unioned by Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

INTEGER_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8}


class SchemaConflict(TypeError):
    """Batches give one column types that cannot be reconciled."""


def _width(t: DataType) -> int | None:
    return INTEGER_WIDTH.get(type(t))


def merge_types(a: DataType, b: DataType, path: str, conflicts: list[str]) -> DataType:
    """The type both `a` and `b` fit in, or `a` after recording a conflict at `path`."""
    if isinstance(a, NullType):
        return b
    if isinstance(b, NullType) or a == b:
        return a
    if _width(a) and _width(b):
        return a if _width(a) >= _width(b) else b
    if isinstance(a, StructType) and isinstance(b, StructType):
        return merge_structs([a, b], path + ".", conflicts)
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_types(a.elementType, b.elementType, path + "[]", conflicts), True)
    conflicts.append(f"{path}: {a.simpleString()} vs {b.simpleString()}")
    return a


def merge_structs(schemas: list[StructType], prefix: str = "", conflicts: list[str] | None = None) -> StructType:
    conflicts = [] if conflicts is None else conflicts
    merged: dict[str, DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            merged[f.name] = merge_types(merged[f.name], f.dataType, prefix + f.name, conflicts) if f.name in merged else f.dataType
    return StructType([StructField(n, t, True) for n, t in merged.items()])


def merged_schema(schemas: list[StructType], declared: StructType | None = None) -> StructType:
    """The schema all batches fit in, declared columns first; raises `SchemaConflict`."""
    conflicts: list[str] = []
    parts = ([declared] if declared is not None else []) + list(schemas)
    merged = merge_structs(parts, "", conflicts)
    if conflicts:
        raise SchemaConflict("; ".join(conflicts))
    return merged


def conform_value(value: Column, have: DataType, want: DataType) -> Column:
    """`value` of type `have` as type `want`: structs rebuilt field by field (missing fields
    as typed nulls, a null struct staying null), arrays element by element, others cast."""
    if isinstance(want, StructType) and isinstance(have, StructType):
        present = {f.name: f.dataType for f in have.fields}
        fields = [
            (conform_value(value.getField(f.name), present[f.name], f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(want, ArrayType) and isinstance(have, ArrayType):
        return F.transform(value, lambda x: conform_value(x, have.elementType, want.elementType))
    if have == want:
        return value
    return value.cast(want)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """`df` in `schema`: present columns widened, missing ones typed nulls."""
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(conform_value(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def merge_batches(frames: list[DataFrame], declared: StructType | None = None) -> DataFrame:
    """One DataFrame of all batches under their merged schema (see the module notes)."""
    if not frames:
        raise ValueError("no batches to merge")
    schema = merged_schema([f.schema for f in frames], declared)
    return reduce(lambda a, b: a.unionByName(b), [conform(f, schema) for f in frames])
