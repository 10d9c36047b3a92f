"""Conversion jobs composed from the stages: one job, or every configured job in one pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlflux.operators.convert import convert, decode, validate
from xmlflux.operators.jobs import assign_jobs, spread_for_parsing
from xmlflux.operators.route import encoded_value, publish_rows
from xmlflux.sources.config import ConfigTables, Job, start_job, start_jobs
from xmlflux.sources.tables import messages


@dataclass
class Run:
    """A started conversion over a set of records: the jobs and their per-record results."""

    jobs: list[Job]
    not_started: list[tuple]
    converted: DataFrame
    records: DataFrame | None = None  # the records read, one row per (job, record copy)
    encode: Callable[[list[Job]], Column] = encoded_value  # makes the published values

    def published(self, with_job: bool = False, broker_columns: bool = False) -> DataFrame:
        return publish_rows(self.converted, self.jobs, with_job, broker_columns, self.encode)


def run_job(spark: SparkSession, data_dir: str, job: str, records: DataFrame | None = None) -> Run:
    """Start one job (refusing when its checks fail) and convert its subscribed records."""
    started = start_job(ConfigTables(spark, data_dir), job)
    source = messages(spark, data_dir) if records is None else records
    assigned = assign_jobs(source, [started])
    return Run([started], [], convert(spread_for_parsing(assigned), [started]), assigned)


def run_all_jobs(spark: SparkSession, data_dir: str, records: DataFrame | None = None) -> Run:
    """Start every job that passes its checks and convert all of them over one scan."""
    jobs, failed = start_jobs(ConfigTables(spark, data_dir))
    source = messages(spark, data_dir) if records is None else records
    if not jobs:
        empty = source.limit(0).withColumn("job", F.lit(None).cast("string"))
        return Run([], failed, empty, empty)
    assigned = assign_jobs(source, jobs)
    return Run(jobs, failed, convert(spread_for_parsing(assigned), jobs), assigned)


def validate_all_jobs(spark: SparkSession, data_dir: str) -> Run:
    """Every job that can start, with its records decoded and validated only.

    For reports on validation outcomes: no stylesheet or binding work is done.
    """
    jobs, failed = start_jobs(ConfigTables(spark, data_dir))
    if not jobs:
        return Run([], failed, messages(spark, data_dir).limit(0))
    return Run(jobs, failed, validate(decode(spread_for_parsing(assign_jobs(messages(spark, data_dir), jobs))), jobs))
