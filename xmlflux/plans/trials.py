"""Trying out changed schemas and stylesheets on the records of the log. Nothing is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlflux.operators.convert import convert, decode, validate
from xmlflux.operators.jobs import assign_jobs, spread_for_parsing
from xmlflux.sources.config import Job, start_job
from xmlflux.sources.tables import ConfigTables, messages

RECORD = ["topic", "partition", "offset"]


def validate_records(tables: ConfigTables, job: str) -> DataFrame:
    """Each record's verdict against the XSD that the tables give the job, included files and all."""
    started = start_job(tables, job)
    records = spread_for_parsing(assign_jobs(messages(tables.spark, tables.data_dir), [started]))
    return validate(decode(records), [started]).select(*RECORD, "is_valid", F.col("v_code").alias("code")).distinct()


def compare_versions(records: DataFrame, old: Job, new: Job) -> DataFrame:
    """Records whose outcome differs between two versions of a job.

    ``old_code`` and ``new_code`` are failure codes, null for a record that converts. ``changed``
    names the fields that differ, in schema order, if it converts in both. Both versions run in one
    pass over the records of the old version's topics.
    """
    source = spread_for_parsing(assign_jobs(records, [old])).select(*RECORD, "key", "value", "job")
    before = convert(source, [old]).select(*source.columns, F.struct("code", "values").alias("old"))
    both = convert(before, [new]).select(*RECORD, "old", F.struct("code", "values").alias("new"))

    def value(version: str, job: Job, name: str) -> Column:
        names = job.output_schema.field_names
        return F.col(version)["values"][names.index(name)] if name in names else F.lit(None).cast("string")

    fields = dict.fromkeys([*old.output_schema.field_names, *new.output_schema.field_names])
    differing = [F.when(~value("old", old, n).eqNullSafe(value("new", new, n)), F.lit(n)) for n in fields]
    converts = F.col("old.code").isNull() & F.col("new.code").isNull()
    changed = F.when(converts, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    compared = both.select(*RECORD, F.col("old.code").alias("old_code"), F.col("new.code").alias("new_code"), changed.alias("changed"))
    return compared.where(~F.col("old_code").eqNullSafe(F.col("new_code")) | (F.size("changed") > 0)).distinct()
