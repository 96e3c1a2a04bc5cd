"""Command line: ``python -m velostar <job> <tables_dir> [--month yyyyMM] [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from velostar import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main() -> None:
    available = _jobs()
    p = argparse.ArgumentParser(prog="velostar", description="Run a named trip job over a folder of tables.")
    p.add_argument("job", nargs="?", choices=sorted(available))
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("--month", help="month to process, yyyyMM, for jobs that take one")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--out", help="write the result as Parquet here instead of printing")
    p.add_argument("--checkpoint-dir", help="shared folder for staging, logs and checkpoints")
    p.add_argument("--list", action="store_true", help="list the jobs")
    a = p.parse_args()
    if a.list or not a.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if a.month and "month" not in inspect.signature(available[a.job]).parameters:
        p.error(f"{a.job} takes no month")
    spark = SparkSession.builder.appName(f"velostar-{a.job}").getOrCreate()
    if a.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(a.checkpoint_dir)
    df = available[a.job](spark, a.tables_dir, **({"month": a.month} if a.month else {}))
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
