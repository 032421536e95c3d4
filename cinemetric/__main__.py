"""Run one job from the command line.

    python -m cinemetric JOB FOLDER [OUTPUT]

FOLDER holds the bronze feed tables as ``<feed>.parquet``.  Without OUTPUT
the first rows are shown; with it the result is written there as Parquet.
``python -m cinemetric --list`` names the jobs.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from cinemetric import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str]) -> int:
    table = available()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        for name in sorted(table):
            summary = (table[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {summary}")
        return 0
    if argv[0] not in table or len(argv) < 2:
        print(f"unknown job or missing folder; try --list\n{__doc__}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"cinemetric-{argv[0]}").getOrCreate()
    result = table[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("overwrite").parquet(argv[2])
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
