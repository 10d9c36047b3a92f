"""Run one job from the command line and write its result as Parquet.

    python -m xmlflux convert_and_route /data/broker-dump /data/out --job orders-convert
    spark-submit --py-files xmlflux.zip xmlflux/__main__.py hot_keys /data/broker-dump /data/hot-keys

The session comes from the environment (``spark-submit`` settings or a local default); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from xmlflux.plans import queries


def _jobs() -> dict:
    return {name: fn for name, fn in vars(queries).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="xmlflux", description=__doc__.split("\n")[0])
    parser.add_argument("name", choices=sorted(jobs), help="the job to run")
    parser.add_argument("data_dir", help="folder holding xml_messages and the configuration tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--job", help="conversion job name, for jobs that take one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"xmlflux {args.name}").getOrCreate()
    fn = jobs[args.name]
    kwargs = {"job": args.job} if args.job and "job" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
