"""Run one job from the command line.

    spark-submit --py-files strata.zip -m strata delay_report s3a://lake/landing --out s3a://lake/reports/delay
    python -m strata --load flight_lines s3a://lake/delivered --out s3a://lake/landing
    python -m strata --list

Every job reads the landing tables under ROOT (``<name>.parquet``); with
``--out`` the result is written as Parquet, otherwise its first rows are shown.
``--load TABLE FOLDER`` makes such a table from the text files below a folder.
"""

from __future__ import annotations

import argparse
import inspect
import re

from pyspark.sql import SparkSession

from strata.plans import customers, flight_analysis, flights, incremental, network, roster, steps
from strata.sources.files import load_landing

MODULES = [flight_analysis, flights, customers, roster, network, incremental, steps]


def jobs() -> dict:
    """Every public function of the job modules taking ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith(("_", "load_")) or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name.removesuffix("_step")] = fn
    return found


def purpose(fn) -> str:
    """First line of a job's docstring, following a wrapper to the function it applies."""
    doc = inspect.getdoc(fn) or ""
    ref = re.match(r":func:`(\w+)`", doc)
    if ref:
        target = getattr(inspect.getmodule(fn), ref.group(1), None)
        doc = inspect.getdoc(target) or doc
    return doc.splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run a strata job over landing tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--load", nargs=2, metavar=("TABLE", "FOLDER"), help="store the text files below FOLDER as OUT/TABLE.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they do")
    args = parser.parse_args(argv)
    if args.load:
        if not args.out:
            parser.error("--load needs --out, the folder of the landing tables")
        table, folder = args.load
        load_landing(SparkSession.builder.appName("strata-load").getOrCreate(), folder, f"{args.out.rstrip('/')}/{table}.parquet")
        return
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:34s} {purpose(registry[name])}")
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
