"""Run one job from the command line.

    python -m shelfwise list
    python -m shelfwise <job> <data_dir> [--out PATH] [--show N] [--master URL]

``data_dir`` holds the source tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet (replacing what is there); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from shelfwise.plans import queries, streaming_jobs
from shelfwise.session import build_session


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the query and streaming modules, by name."""
    jobs = {}
    for module in (queries, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding customers.parquet, products.parquet, purchases.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; known jobs: {', '.join(sorted(jobs))}")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
