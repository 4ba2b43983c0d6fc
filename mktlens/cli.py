"""Command line: run one job over a data folder and show or save its result.

    python -m mktlens --list
    python -m mktlens platform_performance /data/marketing --show 20
    python -m mktlens load_marketing_tables /data/marketing --out /warehouse/marketing
    python -m mktlens revenue_by_country /data/marketing --save /reports/by_country --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mktlens.plans import marketing as plans
from mktlens.session import OUTPUT_KEY, builder
from mktlens.streaming import jobs as streams


def jobs() -> dict:
    """Every job of (spark, root) defined in the plans and streaming modules, by name."""
    found = {}
    for module in (plans, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    """Parse the command line, run the job and print or save its result."""
    registry = jobs()
    ap = argparse.ArgumentParser(prog="python -m mktlens", description="Run a marketing analytics job on Spark.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("root", nargs="?", help="folder holding the raw tables")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    ap.add_argument("--out", default=None, help="folder for published tables (spark.mktlens.output.dir)")
    ap.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    ap.add_argument("--save", default=None, help="write the result to this new path")
    ap.add_argument("--format", default="parquet", help="file format for --save")
    args = ap.parse_args(argv)
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.root or args.job not in registry:
        ap.error("give a known job and a data folder (see --list)")
    b = builder(master=args.master)
    if args.out:
        b = b.config(OUTPUT_KEY, args.out)
    spark = b.getOrCreate()
    df = registry[args.job](spark, args.root)
    if args.save:
        df.write.format(args.format).option("header", "true").save(args.save)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
