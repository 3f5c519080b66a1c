"""Run one job from the command line.

    python -m tickmart publish_jobs.symbol_mart_publish /data/tables --output /data/out/mart
    spark-submit --py-files tickmart.zip -m tickmart load_jobs.incremental_load /data/tables

JOB names a function of ``(spark, tables_dir)`` in ``tickmart.plans`` or
``tickmart.streaming`` as ``module.function``.  The result is written as
Parquet to ``--output`` when given, otherwise counted and shown.
"""

from __future__ import annotations

import argparse
import importlib

from tickmart.session import build_session

PACKAGES = ("tickmart.plans", "tickmart.streaming")


def resolve(job: str):
    module_name, _, func_name = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, func_name):
            return getattr(module, func_name)
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickmart", description="Run one tickmart job.")
    parser.add_argument("job", help="module.function under tickmart.plans or tickmart.streaming")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
