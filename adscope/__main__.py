"""Run one report job from the command line and write its result as Parquet.

    python -m adscope <job> <base_dir> <output_path> [--param name=value ...]
    python -m adscope --list

The session comes from the usual Spark configuration (spark-submit options
or spark-defaults), which must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adscope.plans.catalog import reports


def _value(text: str):
    """Whole numbers and decimals as numbers, comma lists as tuples, else text."""
    if "," in text:
        return tuple(part for part in text.split(","))
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, sep, value = item.partition("=")
        if not sep or not name:
            raise SystemExit(f"parameter {item!r} is not name=value")
        params[name] = _value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding one Parquet table per raw table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = reports()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"adscope-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.base_dir, **_parse_params(args.param))
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
