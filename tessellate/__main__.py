"""Run one job from the command line.

    python -m tessellate mobility.trips_by_city_month /data/raw [--show 20] [--master local[8]]

The job reads the raw tables under the given folder, writes what it writes
under the shared checkpoint folder, and the first rows of its result are shown.
"""

from __future__ import annotations

import argparse
import importlib

from tessellate.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessellate")
    parser.add_argument("job", help="<module>.<job> in tessellate.plans, e.g. mobility.trips_by_city_month")
    parser.add_argument("root", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master (default: the cluster's)")
    args = parser.parse_args(argv)
    module_name, job_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tessellate.plans.{module_name}"), job_name)
    spark = build_session(args.master)
    job(spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
