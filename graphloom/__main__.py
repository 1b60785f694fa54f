"""Command line: run a named job over a folder of stored tables.

    python -m graphloom list
    python -m graphloom run pagerank /data/shop --out /data/out/ranks --show 20
    python -m graphloom run mcl /data/shop --run-folder /data/runs/mcl --set inflation=2.0

`--master` defaults to the environment's Spark setup (spark-submit or
`local[*]`); set `spark.checkpoint.dir` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from graphloom.queries import clustering, crawling, files, graphs, matrices, ranking
from graphloom.session import run_folder

MODULES = (files, crawling, graphs, matrices, ranking, clustering)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom", description="Link-graph analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet here (replaced)")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--run-folder", help="keep rounds and side outputs here; a stopped run resumes from it")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    accepted = {p.name: p.default for p in list(inspect.signature(registry[args.job]).parameters.values())[2:]}
    settings = dict(s.partition("=")[::2] for s in args.set)
    unknown = sorted(set(settings) - (set(accepted) - {"out"}))
    if unknown or (args.run_folder and "out" not in accepted):
        parser.error(f"{args.job} takes no {', '.join(unknown) or 'run folder'}")
    settings = {name: type(accepted[name])(value) for name, value in settings.items()}
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"graphloom-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if "out" in accepted:
        settings["out"] = args.run_folder or run_folder(spark, args.job)
        print(f"rounds and side outputs: {settings['out']}")
    result = registry[args.job](spark, args.tables, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
