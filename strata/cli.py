"""Command-line runner: ``python -m strata JOB FOLDER [--output PATH]``.

Runs one job of :mod:`strata.plans` on the tables in FOLDER (one
``<name>.parquet`` per table) and either writes the result as Parquet to
PATH or prints its first rows. ``python -m strata --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import configs, faults, gold, history, refinement, removal, reports, training
from strata.session import build_session

_MODULES = (reports, refinement, history, removal, gold, training, faults, configs)
# Jobs whose function name differs from the job name.
_RENAMED = {"latest_per_key_job": "latest_per_key", "read_increment_job": "read_increment"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plans modules taking (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[_RENAMED.get(name, name)] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", default="local[*]", help="Spark master when no session is running")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return None
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    session = spark or build_session(args.master)
    result = registry[args.job](session, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return result
