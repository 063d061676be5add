"""Run one job over a folder of tables and write its result as Parquet.

    python -m logweave <job> <tables_folder> <output_folder>
    python -m logweave --list

Streaming jobs run until they have caught up with the input and stop; run
them again later to continue from their checkpoint.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import changes, logs, playback, records, snapshots, social, taxi, votes, words
from .session import configure_for_scale
from .streaming import colour_updates, index_totals, jobs as streams, trending

MODULES = [votes, words, records, snapshots, logs, changes, playback, taxi, social, streams, colour_updates,
           index_totals, trending]


def available_jobs() -> dict:
    """Job functions of (spark, folder) by name, taken from the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            summary = (found[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:30s} {summary}")
        return 0
    if args.job not in found or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and a new output folder")
    spark = SparkSession.builder.appName(f"logweave {args.job}").getOrCreate()
    configure_for_scale(spark)
    found[args.job](spark, args.tables).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
