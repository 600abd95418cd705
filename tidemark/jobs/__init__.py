"""Ready-made replication jobs over a folder of tables, and the SQL that states their results.

Each job is a function `(spark, folder, **params)` returning a DataFrame, where the folder
holds the replication tables as `<folder>/<table>.parquet`. For most jobs a DuckDB statement
of the same result over the same tables lives in `sql/<job>.sql`; the test suite runs both
and compares them.
"""

from __future__ import annotations

from importlib import import_module, resources

# Modules holding ready-made jobs, searched in this order by `job`.
JOB_MODULES = ("documents", "history", "merges", "syncs", "mutations", "dumps", "streams")


def result_sql(name: str) -> str:
    """Text of `sql/<name>.sql`, a DuckDB statement of what job `name` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def job(name: str):
    """The ready-made job called `name`, looked up across the job modules."""
    for module in JOB_MODULES:
        try:
            mod = import_module(f"{__package__}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(f"no ready-made job named {name!r}")
