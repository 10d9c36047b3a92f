"""Running a job's dead letters again once their cause is mended.

A dead letter says what went wrong but holds no payload. It names its source record though, which is
still in the log; that is converted again with the mended files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.operators.convert import convert
from xmlflux.operators.jobs import assign_jobs, spread_for_parsing
from xmlflux.operators.route import record_struct
from xmlflux.session import written
from xmlflux.sources.config import Job

RECORD_ID = ["topic", "partition", "offset"]


def outcomes(messages: DataFrame, job: Job) -> DataFrame:
    """Each record's ``key``, the ``record`` it converts to, or the ``stage`` and ``code`` at which it fails."""
    converted = convert(spread_for_parsing(assign_jobs(messages, [job])), [job])
    record = F.when(F.col("stage").isNull(), record_struct(job))
    return converted.select(*RECORD_ID, F.col("key_text").alias("key"), "stage", "code", record.alias("record")).distinct()


def add_records(converted: DataFrame, table: str) -> None:
    """Add converted records to the table in a folder, but for those it holds already."""
    rows = converted.select(*RECORD_ID, "key", "record")
    try:
        held = converted.sparkSession.read.schema(rows.schema).parquet(table).select(*RECORD_ID)
        rows = rows.join(held, RECORD_ID, "left_anti")
    except AnalysisException:  # the first records make the folder
        pass
    rows.write.mode("append").parquet(table)


def replay(messages: DataFrame, failures: DataFrame, mended: Job, table: str) -> DataFrame:
    """Convert the source records of dead letters with the mended job and add what now converts to ``table``.

    ``failures`` has the source record's topic, partition and offset, and the ``stage`` and ``code`` of its failure.
    Returns a row for each with both outcomes. Running it again adds nothing more, and records that
    fail again get no further dead letter.
    """
    failed = failures.select(*RECORD_ID, F.col("stage").alias("old_stage"), F.col("code").alias("old_code")).distinct()
    # the failures are few and narrow: Spark filters the log by them before it moves any payload
    again = outcomes(messages.join(failed.select(*RECORD_ID), RECORD_ID, "left_semi"), mended)
    report = written(failed.join(again, RECORD_ID).select(
        *RECORD_ID, "key", "old_stage", "old_code", F.col("stage").alias("new_stage"), F.col("code").alias("new_code"), "record"), "replay")
    add_records(report.where("new_stage is null"), table)
    return report.drop("key")
