"""Command line: run one job over a folder of feeds and print its result.

    python -m tillroll refresh_star_schema /data/feeds --warehouse /data/warehouse
    python -m tillroll revenue_analysis /data/feeds --show 20
    python -m tillroll --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder of the feed tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--warehouse", default=None, help="warehouse folder for written tables")
    parser.add_argument("--checkpoint", default=None, help="shared folder for checkpoints")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job name from --list and the feed folder")
    from tillroll.session import local_session

    spark = local_session(args.master, warehouse=args.warehouse, checkpoint=args.checkpoint)
    getattr(jobs, args.job)(spark, args.root).show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
