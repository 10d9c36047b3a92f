"""Routing converted records to their destinations, and building the published records.

A record leaves by exactly one main route: the output topic when every stage succeeded, the
dead-letter topic otherwise. A record failing validation also goes to the validation-error
topic. All routes share one row shape, so a single pass writes every destination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from xmlflux.functions.avro import RecordSchema, branch_arrays, encode_values, frame
from xmlflux.operators.jobs import per_job
from xmlflux.sources.config import Job

OUTPUT, VALIDATION_ERROR, DEAD_LETTER = "output", "validation_error", "dead_letter"


def original_key(key_text: Column) -> Column:
    """The key as error records carry it: '' for a null key, which their schemas do not allow."""
    return F.coalesce(key_text, F.lit(""))


def record_struct(job: Job, values: Column | None = None) -> Column:
    """The bound field values as a struct in schema field order."""
    values = F.col("values") if values is None else values
    return F.struct(*[values[i].alias(f.name) for i, f in enumerate(job.output_schema.fields)])


def filter_invalid(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("is_valid"))


def split_transformed(transformed: DataFrame) -> DataFrame:
    """``branch``: 'bind' for valid records the stylesheet accepted, else 'dead_letter'."""
    ok = F.col("is_valid") & ~F.coalesce(F.col("t_failed"), F.lit(True))
    return transformed.withColumn("branch", F.when(ok, F.lit("bind")).otherwise(F.lit(DEAD_LETTER)))


def split_bound(bound: DataFrame) -> DataFrame:
    """``branch`` of records that reached binding: 'output' when bound, else 'dead_letter'."""
    reached = bound.where(F.col("is_valid") & ~F.col("t_failed"))
    return reached.withColumn("branch", F.when(F.col("b_code").isNull(), F.lit(OUTPUT)).otherwise(F.lit(DEAD_LETTER)))


def validation_error_records(converted: DataFrame) -> DataFrame:
    """(ValidationError, OriginalMessageKey) of every invalid record; the payload is not kept."""
    return filter_invalid(converted).withColumns({
        "ValidationError": F.col("v_message"),
        "OriginalMessageKey": original_key(F.col("key_text")),
    })


def dead_letter_records(converted: DataFrame) -> DataFrame:
    """(Exception, OriginalMessageKey) of every record that failed any stage."""
    return converted.where(F.col("stage").isNotNull()).withColumns({
        "Exception": F.col("message"),
        "OriginalMessageKey": original_key(F.col("key_text")),
    })


def merge_dead_letters(validate_or_transform: DataFrame, bind_failures: DataFrame) -> DataFrame:
    """The two dead-letter branches as one stream; they are disjoint, so every row is kept."""
    return validate_or_transform.unionByName(bind_failures)


def routes(converted: DataFrame) -> DataFrame:
    """One row per (record, destination) with ``route``, ``dest_topic`` and ``schema_id``.

    Generating the routes with ``explode`` also keeps the stage columns above it computed once.
    """
    jobs_routes = (
        F.when(F.col("stage").isNull(), F.array(F.lit(OUTPUT)))
        .when(F.col("stage") == "validate", F.array(F.lit(VALIDATION_ERROR), F.lit(DEAD_LETTER)))
        .otherwise(F.array(F.lit(DEAD_LETTER)))
    )
    return converted.withColumn("route", F.explode(jobs_routes))


def destination_columns(routed: DataFrame, jobs: list[Job]) -> DataFrame:
    route = F.col("route")

    def by_route(j: Job, out, ve, dl) -> Column:
        return F.when(route == OUTPUT, F.lit(out)).when(route == VALIDATION_ERROR, F.lit(ve)).otherwise(F.lit(dl))

    return routed.withColumns({
        "dest_topic": per_job(jobs, lambda j: by_route(j, j.output_topic, j.validation_error_topic, j.dead_letter_topic)),
        "schema_id": per_job(jobs, lambda j: by_route(
            j, j.output_schema_id, j.validation_error_schema_id, j.dead_letter_schema_id)).cast("int"),
    })


def encoded_value(jobs: list[Job]) -> Column:
    """Framed Avro bytes of the row's route: the bound record, or the error record.

    The record's values and its schema's union branches are chosen per route and job as small
    arrays, and one generic expression encodes them.
    """
    is_output = F.col("route") == OUTPUT
    is_invalid = F.col("route") == VALIDATION_ERROR
    values = F.when(is_output, F.col("values")).otherwise(
        F.array(F.col("message"), original_key(F.col("key_text"))).cast("array<string>"))

    def branches(which: int) -> Column:
        def for_job(j: Job) -> Column:
            out, ve, dl = (branch_arrays(s)[which] for s in
                           (j.output_schema, j.validation_error_schema, j.dead_letter_schema))
            return F.when(is_output, out).when(is_invalid, ve).otherwise(dl)
        return per_job(jobs, for_job)

    return frame(F.col("schema_id"), encode_values(values, branches(0), branches(1)))


def json_value(jobs: list[Job]) -> Column:
    """The record of the row's route as UTF-8 text in Avro's JSON encoding, without frame or id."""
    def record(schema: RecordSchema, values: list[Column]) -> Column:
        fields = [(v if f.string_branch is None else F.when(v.isNotNull(), F.struct(v.alias("string")))).alias(f.name)
                  for f, v in zip(schema.fields, values, strict=True)]
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}) if fields else F.lit("{}")

    def for_job(j: Job) -> Column:
        bound = [F.col("values")[i] for i in range(len(j.output_schema.fields))]
        error = [F.col("message"), original_key(F.col("key_text"))]
        return (F.when(F.col("route") == OUTPUT, record(j.output_schema, bound))
                .when(F.col("route") == VALIDATION_ERROR, record(j.validation_error_schema, error))
                .otherwise(record(j.dead_letter_schema, error)))

    return per_job(jobs, for_job).cast("binary")


def routed_columns() -> list[Column]:
    """Columns of a published row besides its value: destination, source position, key, failure."""
    return [
        F.col("dest_topic"),
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key_text").alias("key"),
        F.col("stage"),
        F.col("code"),
        F.col("schema_id"),
    ]


def route_rows(converted: DataFrame, jobs: list[Job], extra: list | None = None) -> DataFrame:
    """Published rows without their encoded value, for reports; one per (record, destination)."""
    routed = destination_columns(routes(converted), jobs)
    return routed.select("job", "route", *routed_columns(), *(extra or [])).distinct()


def publish_rows(converted: DataFrame, jobs: list[Job], with_job: bool = False,
                 broker_columns: bool = False, encode: Callable[[list[Job]], Column] = encoded_value) -> DataFrame:
    """Every published row: destination, source position, key, failure and encoded value.

    ``encode`` makes the value: framed Avro, or ``json_value`` for consumers without a registry.

    With ``broker_columns`` the rows also carry what a broker record needs: the input key
    bytes (``key_bytes``) and headers. Verbatim copies of one broker record give identical
    rows; ``distinct`` keeps one. The de-duplication runs on these compact rows, after the
    map-side conversion, so raw payloads are never shuffled, and a hot group of copies
    collapses in the map-side partial aggregate.
    """
    routed = destination_columns(routes(converted), jobs)
    cols = (["job"] if with_job else []) + routed_columns() + [encode(jobs).alias("value")]
    if broker_columns:
        cols += [F.col("key").alias("key_bytes"), "headers"]
    return routed.select(*cols).distinct()


# Failure (stage, code) pairs a published row can carry, besides none for output rows.
FAILURES = [
    ("validate", "NULL_PAYLOAD"), ("validate", "INVALID_XML"), ("transform", "TRANSFORM_FAILED"),
    ("bind", "NOT_XML"), ("bind", "UNKNOWN_FIELD"), ("bind", "MISSING_FIELD"), ("bind", "TYPE_MISMATCH"),
]


def route_metrics(jobs: list[Job], by_job: bool = False) -> list[Column]:
    """Running counters of published rows per destination topic, stage and code.

    Named ``<dest_topic>|<stage>|<code>`` (empty stage and code for output rows); they ride on
    the job's own pass through ``DataFrame.observe`` and leave its rows unchanged. With ``by_job``
    the names start with ``<job>|``, which keeps jobs that share a topic apart.
    """
    metrics = {}
    for j in jobs:
        own = F.col("job") == j.name if by_job else F.lit(True)
        name = f"{j.name}|" if by_job else ""
        metrics[f"{name}{j.output_topic}||"] = own & (F.col("dest_topic") == j.output_topic) & F.col("stage").isNull()
        for stage, code in FAILURES:
            dests = [j.dead_letter_topic] + ([j.validation_error_topic] if stage == "validate" else [])
            for dest in dests:
                metrics[f"{name}{dest}|{stage}|{code}"] = (
                    own & (F.col("dest_topic") == dest) & (F.col("stage") == stage) & (F.col("code") == code))
    return [F.count_if(cond).alias(name) for name, cond in metrics.items()]


def observe_routes(published: DataFrame, jobs: list[Job], observation: Observation | str) -> DataFrame:
    """The same rows, with per-route counters collected while they are written.

    Pass an ``Observation`` for batch runs (read ``observation.get`` after the write), or a
    name for streaming queries (the counters appear in each progress report). Rows with a ``job``
    column are counted per job.
    """
    return published.observe(observation, *route_metrics(jobs, by_job="job" in published.columns))
