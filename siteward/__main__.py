"""Run one table-only job and write its result: ``python -m siteward <job> <root> <out>``.

``root`` holds the platform tables (``<root>/<table>.parquet``); the result is written as
Parquet to ``out``, which must not exist yet.  ``python -m siteward --list`` names the jobs.
Under ``spark-submit`` the cluster's master and partition count are kept; run directly, or
with ``--master local[8]``, it starts a session of its own.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from siteward import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m siteward", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name in sorted(table):
            print(name)
        return 0
    if not (args.job and args.root and args.out):
        parser.error("job, root and out are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")

    from siteward.session import build_session

    spark = build_session(master=args.master, app_name=f"siteward-{args.job}", shuffle_partitions=None)
    table[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
