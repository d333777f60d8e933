"""Run one job from the command line and write its result.

    python -m issuemart JOB INPUT_DIR OUTPUT [--format parquet|csv]
    spark-submit --py-files issuemart.zip issuemart/__main__.py JOB INPUT_DIR OUTPUT

``JOB`` is the name of any job function in ``issuemart.plans`` (for example
``fct_issues`` or ``build_issue_marts``); ``python -m issuemart --list`` prints them.
``INPUT_DIR`` holds the Parquet tables, or the JSON files for ``json_export_to_marts``.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are
taken from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from issuemart.plans import (activity, analytics, audit, exports, fields, files, incremental, issues, marts, models,
                             quality, refresh, versions)

MODULES = [issues, activity, analytics, audit, exports, fields, files, incremental, marts, models, quality, refresh,
           versions]


# Building blocks that other jobs read from, not jobs of their own.
BUILDING_BLOCKS = ("load_", "staged_", "issue_features", "export_documents")


def jobs() -> dict:
    """Public functions of the job modules whose first two parameters are the session and the input folder."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_",) + BUILDING_BLOCKS) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "files_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="issuemart", description="Run one issuemart job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from issuemart.sources.sinks import export_csv, write_parquet_table

    spark = SparkSession.builder.appName("issuemart-" + args.job).getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.format == "csv":
        export_csv(result, args.output)
    else:
        write_parquet_table(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
