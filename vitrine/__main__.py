"""Command line: list the jobs, or run one over a folder of exports.

    python -m vitrine list
    python -m vitrine run dashboard_metrics /data/exports --show 20
    python -m vitrine run executive_metrics /data/exports --set region=SP --set cutoff=2018-06-01
    python -m vitrine run weekly_features /data/exports --out /data/marts/weekly_features

``--out`` writes the result as Parquet to a new folder (an existing one is
never replaced).  Without ``--master`` the session takes its master from the
environment (spark-submit or the cluster's defaults).
"""

from __future__ import annotations

import argparse
import inspect

from vitrine.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def job_options(settings: list[str]) -> dict[str, str | int]:
    """NAME=VALUE settings as keywords; whole numbers become integers."""
    pairs = (s.partition("=") for s in settings)
    return {name: int(value) if value.isdecimal() else value for name, _, value in pairs}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir", help="folder holding <table>.parquet exports")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                     help="an option of the job, such as region, start, cutoff or limit")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0

    options = job_options(args.options)
    if options and "options" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} takes no options")

    from vitrine.session import build_session

    spark = build_session(args.master, app_name=f"vitrine-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
