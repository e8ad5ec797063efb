"""Run one job over a dataset folder from the command line.

    python -m circulation fines_due /data/library --out /data/reports/fines_due
    spark-submit circulation/__main__.py integrity_audit /data/library
    python -m circulation --list

The result is written as Parquet to `--out` when given, otherwise the first
rows are shown. Jobs that write tables of their own put them under a fresh
run folder in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from circulation.operators import analytics, feed, history, lending, purchases, recommend, search_index, stockouts
from circulation.operators import desk as desk_ops
from circulation.operators import integrity as integrity_ops
from circulation.operators import inventory as inventory_ops
from circulation.operators import policies as policies_ops
from circulation.operators import reports as reports_ops
from circulation.plans import analytics as analytics_jobs
from circulation.plans import batches, desk, integrity, inventory, load, maintenance, nightly, policies, reports, streams
from circulation.plans import feed as feed_jobs

OPERATORS = (analytics, feed, history, lending, purchases, recommend, search_index, stockouts, desk_ops, integrity_ops, inventory_ops, policies_ops, reports_ops)

JOBS = {}
for module in (reports, integrity, inventory, policies, analytics_jobs, feed_jobs, desk, batches, maintenance, load, nightly, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
            if params[:2] == ["spark", "root"]:
                JOBS[name] = fn


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="circulation", description="Run a circulation job over a dataset folder.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("root", nargs="?", help="dataset folder holding <table>.parquet")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--as-of", type=dt.date.fromisoformat, metavar="YYYY-MM-DD", help="the day to report on, for jobs that depend on it (default: today, UTC)")
    p.add_argument("--list", action="store_true", help="list the jobs")
    args = p.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = JOBS[name].__doc__ or next((getattr(m, name).__doc__ for m in OPERATORS if hasattr(m, name)), "") or ""
            doc = doc.strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    dated = {"as_of": args.as_of} if args.as_of else {}
    if dated and "as_of" not in inspect.signature(JOBS[args.job]).parameters:
        p.error(f"{args.job} does not depend on a day")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"circulation-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.root, **dated)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
