"""Run a ready-made job from the command line.

    python -m tidemark <job> <folder> [--param name=value ...] [--output path] [--show n]

`folder` holds the tables as `<folder>/<table>.parquet`. The job's result is written as
Parquet to `--output`, or its first rows are printed. Parameters are passed to the job as
keyword arguments (text; `int:` and `bool:` prefixes convert). Run under `spark-submit` to
use a cluster; without a master the session runs locally.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.jobs import job


def _value(text: str):
    if text.startswith("int:"):
        return int(text[4:])
    if text.startswith("bool:"):
        return text[5:].lower() in ("1", "true", "yes")
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a ready-made replication job.")
    parser.add_argument("job", help="job name, such as sync_full_contacts or read_changes_between")
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--param needs name=value, got {item!r}")
        params[name] = _value(value)
    try:
        fn = job(args.job)
    except KeyError as e:
        parser.error(str(e))
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = fn(spark, args.folder, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
