"""Run one job from the command line and write its result.

    python -m hydrolake list
    python -m hydrolake run monthly_flow /data/catchments /out/monthly_flow [--master local[8]]

The result is written as Parquet to the output folder, which must not exist.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hydrolake.plans import catchments, climate, flow, forecast, hydro, ingest, learned, rain, reports, sites, soil, streams

MODULES = [flow, forecast, hydro, ingest, learned, rain, reports, sites, soil, streams, climate, catchments]

# Building blocks that share the job signature but are inputs of other jobs.
HELPERS = {
    "read_flow",
    "flow_monthly_series",
    "read_sites",
    "sites_first",
    "rain_days",
    "valid_flow",
    "valid_rain",
    "rain_threshold_table",
    "read_soils",
    "soil_features",
    "state_soils",
    "signature_data",
    "bfi_data",
}


def jobs() -> dict[str, object]:
    """Every job: public functions of the plan modules taking ``(spark, data_dir)``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hydrolake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--stations", nargs="+", help="only these station IDs, for jobs on daily series")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    job, options = registry[args.job], {}
    if args.stations:
        if "stations" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not select stations")
        options["stations"] = args.stations
    from pyspark.sql import SparkSession

    from hydrolake.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"hydrolake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    job(spark, args.data_dir, **options).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
