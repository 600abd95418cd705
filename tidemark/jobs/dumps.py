"""Ready-made jobs over raw one-line document exports (the `doc_dump` and `app_exports` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import APP_SPEC, read_table, spec_named
from tidemark.plans.store import new_workspace
from tidemark.sources import dump as dp
from tidemark.sources import shapes
from tidemark.spec import TableSpec


def contact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_dump").where(F.col("coll") == F.lit("user_contact"))


def parse_document_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Contact export lines read with the declared contact shape; unusable lines are written
    to a quarantine table with their reason, and the usable ones are returned."""
    lines = contact_lines(spark, folder)
    base = new_workspace(spark, "parse-document-dump")
    dp.quarantine(lines).write.parquet(f"{base}/quarantine")
    return dp.parse_documents(lines)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Contact export lines that cannot be used, with the reason."""
    return dp.quarantine(contact_lines(spark, folder))


def infer_collection_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types of the exported documents of each collection, with counts."""
    return dp.infer_fields(read_table(spark, folder, "doc_dump"), "coll")


def load_document_dump(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All exported documents as one typed table per collection, and the schema found.

    Tables go to `<target>/tables/coll=<name>`, unusable lines with their reason to
    `<target>/quarantine`; without a target, into a new workspace. Every field at any depth gets
    a column or a place in one. Fields whose values have no common type hold them as text.

    Returns (coll, path, type, n_docs) per field: `a.b` is field b of object a, `a[]` stands for
    the elements of array a."""
    lines = read_table(spark, folder, "doc_dump")
    target = target or new_workspace(spark, "load-document-dump")
    shapes.unusable_lines(lines, "line_id").write.parquet(f"{target}/quarantine")
    trees = shapes.build_trees(shapes.find_shapes(lines, "coll"), "coll", shapes.as_text)
    for coll, tree in trees.items():
        rows = shapes.typed_rows(lines.where(F.col("coll") == coll), tree, ["line_id"])
        rows.write.parquet(f"{target}/tables/coll={coll}")
    found = [(coll, *row) for coll, tree in trees.items() for row in tree.listed()]
    return spark.createDataFrame(found, "coll string, path string, type string, n_docs long")


def declared_fields(spec: TableSpec) -> dict[str, str]:
    """Types of the fields that a spec names: instants for time columns, text for the others."""
    return {name: "string" for name in spec.table_columns} | {name: "timestamp" for name in spec.time_columns}


def reconcile_schema_drift(spark: SparkSession, folder: str, spec: str = APP_SPEC) -> DataFrame:
    """The app documents of all export batches in one table, though their shape drifted.

    One row per document, with its `doc_no` and `batch_id`. A field that any batch has is a
    column, null where a document lacks it; declared fields that no batch has are added. Numbers
    widen to the widest type seen. Where a field holds values of types that do not go together,
    the column takes the type of most documents; the others' values are null there and listed in
    `_rejected` with their path, text and reason."""
    lines = read_table(spark, folder, "app_exports").withColumn("spec", F.lit(spec))
    found = shapes.build_trees(shapes.find_shapes(lines, "spec"), "spec", shapes.by_majority)
    tree = found.get(spec, shapes.Field("struct"))
    for name, kind in declared_fields(spec_named(spark, folder, spec)).items():
        tree.below.setdefault(name, shapes.Field(kind))
    return shapes.typed_rows(lines, tree, ["doc_no", "batch_id"])
