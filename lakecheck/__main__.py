"""Run one lakecheck job against a folder of tables.

    python -m lakecheck <job> <tables-folder> [--out <parquet-folder>] [--show N]
    python -m lakecheck --list

The job's result is written as Parquet to ``--out`` (overwritten) or shown.
Writing jobs use ``spark.lakecheck.workspace`` (or the cluster checkpoint
directory) for the layers they build; pass Spark settings with
``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import sys

from lakecheck.plans import (
    check_jobs,
    load_jobs,
    model_jobs,
    model_quality_jobs,
    profile_jobs,
    sales_history_jobs,
    validation_jobs,
    weather_jobs,
)

JOB_MODULES = (check_jobs, load_jobs, model_jobs, model_quality_jobs, profile_jobs, sales_history_jobs, validation_jobs,
               weather_jobs)


def jobs() -> dict[str, object]:
    """Every public job: functions of (spark, tables_folder) defined in the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "root") and returns == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakecheck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from lakecheck.session import build_session

    spark = build_session(master=None, app_name=f"lakecheck-{args.job}", shuffle_partitions=None)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
