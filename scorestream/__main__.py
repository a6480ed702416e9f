"""Run one named query from the command line.

    spark-submit --py-files scorestream.zip -m scorestream hourly_team_scores /data/tables --output /data/out/hourly
    python -m scorestream --list

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from scorestream.plans import queries


def available() -> dict:
    """Every public function of ``queries`` that takes ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="scorestream", description="Run one named score query.")
    parser.add_argument("query", nargs="?", choices=sorted(jobs), help="query to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding score_lines.parquet and the other tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"scorestream-{args.query}").getOrCreate()
    result = jobs[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
