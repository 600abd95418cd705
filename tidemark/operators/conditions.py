"""Bulk requests that pick their documents by a condition on any fields.

Requests are applied in order, each to what the one before left. A condition is any Spark
condition, as a column or SQL text; where it is null the document does not match. `none_of` and
`is_not` are conditions that null meets, as a store that compares whole values has them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATIONS = ("delete_many", "delete_one", "update_many", "update_one", "replace_one")


@dataclass(frozen=True)
class Request:
    """`op` is one of `OPERATIONS`. An update sets `values`; a replacement has them and null in
    all other fields but the key. The "one" operations take the match with the smallest key."""

    op: str
    where: Column | str
    values: dict[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.op not in OPERATIONS:
            raise ValueError(f"unknown operation {self.op!r}; expected one of {', '.join(OPERATIONS)}")


def none_of(name: str, *values: object) -> Column:
    return F.col(name).isNull() | ~F.col(name).isin(*values)


def is_not(name: str, value: object) -> Column:
    return ~F.col(name).eqNullSafe(F.lit(value))


def apply_requests(target: DataFrame, requests: Iterable[Request], key: str = "_id") -> DataFrame:
    """The collection after all requests.

    Only the picked key of each "one" request comes to the driver, found by a partial minimum.
    Everything else is filters and projections, so documents are never shuffled; each such
    request reads the collection once, which should be a stored table if there are many.
    """
    kinds = {f.name: f.dataType for f in target.schema.fields}
    for request in requests:
        if unknown := request.values.keys() - kinds.keys():
            raise ValueError(f"no such fields: {', '.join(sorted(unknown))}")
        condition = F.expr(request.where) if isinstance(request.where, str) else request.where
        chosen = F.coalesce(condition, F.lit(False))
        if request.op.endswith("_one"):
            picked = target.where(chosen).agg(F.min(key)).first()[0]
            if picked is None:
                continue
            chosen = F.col(key) == F.lit(picked)
        if request.op.startswith("delete"):
            target = target.where(~F.coalesce(chosen, F.lit(False)))
            continue
        changed = request.values if request.op.startswith("update") else {c: request.values.get(c) for c in kinds if c != key}
        target = target.select(*(F.when(chosen, F.lit(changed[c]).cast(t)).otherwise(F.col(c)).alias(c) if c in changed else c for c, t in kinds.items()))
    return target
