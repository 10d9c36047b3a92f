"""Reports over conversion runs: route counts, invariants, dead letters, fill rates, outcomes.

Every report reads the per-record results of a run (``plans.runs.Run``) and aggregates
narrow projections of them, de-duplicated per record where copies could count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from xmlflux.operators.jobs import per_job
from xmlflux.operators.route import DEAD_LETTER, OUTPUT, VALIDATION_ERROR, observe_routes, route_rows
from xmlflux.plans.runs import Run

JOB_RECORD = ["job", "topic", "partition", "offset"]


def route_counts(run: Run, observation: Observation | str = "routes") -> DataFrame:
    """Rows published per (job, destination, failure stage, failure code).

    The same counts are observed under ``observation`` while the report runs, for listeners.
    """
    rows = observe_routes(route_rows(run.converted, run.jobs), run.jobs, observation)
    return rows.groupBy("job", "dest_topic", "stage", "code").agg(F.count(F.lit(1)).alias("n"))


def routing_invariants(run: Run) -> DataFrame:
    """Per started job: records read = outputs + dead letters, and validation errors ⊆ dead letters."""
    spark = run.converted.sparkSession
    started = spark.createDataFrame([(j.name,) for j in run.jobs], "job string")
    # counted from the records read, independently of the conversion and without any parsing
    read = run.records if run.records is not None else run.converted
    counted = read.select(*JOB_RECORD).distinct().groupBy("job").agg(F.count(F.lit(1)).alias("records"))
    records = started.join(counted, "job", "left").select(
        "job", F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"))
    rows = route_rows(run.converted, run.jobs)
    per_record = rows.groupBy("job", "src_topic", "src_partition", "src_offset").agg(
        F.count_if(F.col("route") == OUTPUT).alias("o"),
        F.count_if(F.col("route") == VALIDATION_ERROR).alias("ve"),
        F.count_if(F.col("route") == DEAD_LETTER).alias("dl"),
    )
    per_job = per_record.groupBy("job").agg(
        F.sum("o").alias("outputs"),
        F.sum("ve").alias("validation_errors"),
        F.sum("dl").alias("dead_letters"),
        F.count_if((F.col("ve") > 0) & (F.col("dl") == 0)).alias("ve_without_dl"),
    )
    return records.join(per_job, "job", "left").select(
        "job",
        F.col("records").cast("long").alias("records"),
        F.coalesce(F.col("outputs"), F.lit(0)).cast("long").alias("outputs"),
        F.coalesce(F.col("validation_errors"), F.lit(0)).cast("long").alias("validation_errors"),
        F.coalesce(F.col("dead_letters"), F.lit(0)).cast("long").alias("dead_letters"),
        (F.col("records") == F.coalesce(F.col("outputs"), F.lit(0)) + F.coalesce(F.col("dead_letters"), F.lit(0)))
        .alias("holds_total"),
        (F.coalesce(F.col("ve_without_dl"), F.lit(0)) == 0).alias("holds_subset"),
    )


def dead_letter_summary(run: Run) -> DataFrame:
    """Dead letters per (job, stage, code): rows, distinct keys and source time range."""
    rows = route_rows(run.converted, run.jobs, extra=["timestamp"]).where(F.col("route") == DEAD_LETTER)
    per_key = rows.groupBy("job", "stage", "code", "key").agg(
        F.count(F.lit(1)).alias("kn"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    return per_key.groupBy("job", "stage", "code").agg(
        F.sum("kn").cast("long").alias("n"),
        F.count("key").cast("long").alias("distinct_keys"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


def field_fill_rates(run: Run) -> DataFrame:
    """Per job and output field: how many published records leave it null, empty or filled.

    Every field of every started job gets a row, also when the job published nothing.
    """
    spark = run.converted.sparkSession
    outputs = run.converted.where(F.col("stage").isNull()).select(*JOB_RECORD, "values").distinct()
    names = per_job(run.jobs, lambda j: F.array(*[F.lit(n) for n in j.output_schema.field_names])
                    .cast("array<string>"))
    fields = outputs.select("job", F.posexplode(names).alias("i", "field"), "values").select(
        "job", "field", F.col("values")[F.col("i")].alias("v"))
    # every published record gives exactly one row per declared field, so the row count is records
    counted = fields.groupBy("job", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("v").isNull()).alias("null_n"),
        F.count_if(F.col("v") == "").alias("empty_n"),
        F.count_if(F.col("v") != "").alias("filled_n"),
    )
    declared = spark.createDataFrame(
        [(j.name, f) for j in run.jobs for f in j.output_schema.field_names], "job string, field string")
    zero = F.lit(0).cast("long")
    return declared.join(counted, ["job", "field"], "left").select(
        "job", "field", *[F.coalesce(F.col(c), zero).alias(c) for c in ["records", "null_n", "empty_n", "filled_n"]])


def validation_breakdown(run: Run) -> DataFrame:
    """Records per job by validation outcome: the first reason class that applies, or VALID.

    Needs only validated records (``plans.runs.validate_all_jobs``).
    """
    reasons = run.converted.select(*JOB_RECORD, F.coalesce(F.col("v_reason"), F.lit("VALID")).alias("reason"))
    return reasons.distinct().groupBy("job", "reason").agg(F.count(F.lit(1)).alias("n"))


def unknown_field_counts(run: Run) -> DataFrame:
    """Per job, records whose stylesheet result has a child the output schema does not declare, by name."""
    failed = run.converted.where(F.col("b_code") == "UNKNOWN_FIELD")
    names = per_job(run.jobs, lambda j: F.array(*[F.lit(n) for n in j.output_schema.field_names])
                    .cast("array<string>"))
    unknown = failed.select(
        *JOB_RECORD,
        F.array_distinct(F.transform(F.filter("pairs", lambda p: ~F.array_contains(names, p["name"])),
                                     lambda p: p["name"])).alias("names"))
    per_record = unknown.select(*JOB_RECORD, F.explode("names").alias("name")).distinct()
    return per_record.groupBy("job", "name").agg(F.count(F.lit(1)).alias("n"))


def error_patterns(run: Run) -> DataFrame:
    """Dead letters grouped by failure, parser position and message class.

    The class is the error text without its position, with quoted values and numbers masked, so
    one systematic producer bug shows as one large group however its values vary.
    """
    dead = run.converted.where(F.col("stage").isNotNull()).select(*JOB_RECORD, "key_text", "stage", "code", "message")
    position = r"lineNumber: (\d+); columnNumber: (\d+); "
    pattern = F.regexp_replace(F.regexp_replace(F.regexp_replace("message", position, ""), r"'[^']*'", "'…'"),
                               r"\d+", "#")
    classified = dead.distinct().select(
        "job", "stage", "code", "key_text",
        F.nullif(F.regexp_extract("message", position, 1), F.lit("")).try_cast("int").alias("line"),
        F.nullif(F.regexp_extract("message", position, 2), F.lit("")).try_cast("int").alias("column"),
        pattern.alias("pattern"))
    return classified.groupBy("job", "stage", "code", "line", "column", "pattern").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("key_text").alias("distinct_keys"))
