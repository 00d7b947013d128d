"""Run one job from the command line and write its result as Parquet.

    python -m snapmetrics creator_engagement_rank /data/social /data/reports/creators

    python -m snapmetrics stream_follow_backs /data/social /data/reports/day2 --state /data/state/follow-backs

A streaming job given the ``--state`` folder of an earlier run resumes where that
run stopped. The output folder must not exist yet. On a cluster, submit this file with
``spark-submit`` (with the package on the Python path); the session then
takes the cluster's configuration, including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from snapmetrics import jobs
from snapmetrics.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="snapmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("location", help="folder holding {table}.parquet for each social table")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    parser.add_argument("--state", help="folder in which a streaming job keeps its tables and checkpoints")
    args = parser.parse_args(argv)
    job = catalogue[args.job]
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    options = {"state": args.state} if args.state else {}
    spark = build_session(app_name=f"snapmetrics-{args.job}")
    job(spark, args.location, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
