"""Per-job parameters as column expressions.

Several jobs can run over one scan of the broker dump: each record is paired with every job
subscribed to its topic, and a job's artefacts are chosen per row by a CASE on the ``job``
column. The artefacts are literals in the plan, so no join is needed and the compiled schema or
stylesheet is looked up in the executor's cache.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlflux.sources.config import Job


def per_job(jobs: list[Job], value: Callable[[Job], Column]) -> Column:
    """The expression ``value(job)`` of the row's job."""
    if len(jobs) == 1:
        return value(jobs[0])
    expr = None
    for j in jobs:
        cond = F.col("job") == F.lit(j.name)
        expr = F.when(cond, value(j)) if expr is None else expr.when(cond, value(j))
    return expr


def assign_jobs(records: DataFrame, jobs: list[Job]) -> DataFrame:
    """Records of the jobs' topics, once per subscribed job, with a ``job`` column.

    Topic names match exactly; the filter reaches the Parquet scan.
    """
    by_topic: dict[str, list[str]] = {}
    for j in jobs:
        for t in dict.fromkeys(j.topics):
            by_topic.setdefault(t, []).append(j.name)
    subscribed = records.where(F.col("topic").isin(sorted(by_topic)))
    if len(jobs) == 1:
        return subscribed.withColumn("job", F.lit(jobs[0].name))
    names = None
    for t, js in by_topic.items():
        arr = F.array(*[F.lit(n) for n in js])
        cond = F.col("topic") == F.lit(t)
        names = F.when(cond, arr) if names is None else names.when(cond, arr)
    return subscribed.withColumn("job", F.explode(names))


PARSE_PARTITIONS = "spark.xmlflux.parsePartitions"


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Deal records round-robin over as many partitions as ``spark.xmlflux.parsePartitions`` says.

    Parsing is CPU-bound, and a dump stored in few large row groups scans in few tasks; dealing
    the rows out spreads them evenly, copies of one record included. Unset, records are parsed
    where they are read, whatever their number.
    """
    partitions = records.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return records.repartition(int(partitions)) if partitions and not records.isStreaming else records
