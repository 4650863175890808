"""Command line: the pipelines over the user's own names, and jobs over a data folder.

    python -m docflow import landing travel.airports --folder /data --quarantine bad
    python -m docflow load films.movies=in/movies.csv films.ratings=in/ratings.csv --folder /data
    python -m docflow export travel.airports out/airports.json --folder /data
    python -m docflow publish --folder /data --ratings films.ratings --tags films.tags \\
        --movies films.movies --interactions out/interactions.csv --items out/items.csv

A job reads the tables of a data folder and writes its result as Parquet:

    spark-submit --py-files docflow.zip docflow/__main__.py build_interactions \
        --data /data/movielens --out /out/interactions
    python -m docflow --list

Jobs are the ``*_job(spark, root)`` functions of the plan modules; the name
is the function name without ``_job``. Jobs that need working space use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docflow.commands import COMMANDS, run_command
from docflow.plans import (
    airports, catalog, changed_interactions, comparison, engagement, graph, history, models, movie_details, nearest, ratings, recommender, releases, tags, training_set,
)

MODULES = (recommender, releases, changed_interactions, airports, nearest, catalog, movie_details, ratings, tags, engagement, graph, models, history, training_set, comparison)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return run_command(argv)
    parser = argparse.ArgumentParser(prog="docflow", description="Run one job over a data folder. Other commands: " + ", ".join(COMMANDS))
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="where to write the job's result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            fn = available[name]
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else fn.__module__}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    spark = SparkSession.builder.appName(f"docflow-{args.job}").getOrCreate()
    available[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0
