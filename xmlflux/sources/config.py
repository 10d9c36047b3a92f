"""Job configuration: property lines, artefact files and registry ids.

A conversion job is configured by property lines (``input-topics``, ``xsd-file``, ``xsl-file``,
``avro-file``, ``output-topic``, ``validation-error-topic``, ``dead-letter-queue``,
``schema.registry.url``). Its three artefacts (XSD, XSLT 1.0 stylesheet, Avro schema) come from
the schema files table, and every destination's schema id from the registry table.

The configuration tables are small and fixed in size; they are still processed as Spark jobs so
that every job's checks run together. Starting one job (``start_job``) brings only that job's
few configuration rows to the driver, once, the way a streaming job loads its artefacts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.functions.avro import RecordSchema, canonical_json, parse_record_schema
from xmlflux.sources.tables import ConfigTables

# Property name -> configuration column, in the order the columns are reported.
PROPERTY_COLUMNS = {
    "xsd-file": "xsd_file",
    "xsl-file": "xsl_file",
    "avro-file": "avro_file",
    "output-topic": "output_topic",
    "validation-error-topic": "validation_error_topic",
    "dead-letter-queue": "dead_letter_topic",
    "schema.registry.url": "registry_url",
}
# Properties a job cannot start without, in the order they are checked.
REQUIRED_PROPERTIES = [
    "input-topics", "xsd-file", "xsl-file", "avro-file",
    "output-topic", "validation-error-topic", "dead-letter-queue",
]
# The error-record schemas every job writes with.
VALIDATION_ERROR_SCHEMA_PATH = "bundled/validation-error.avsc"
DEAD_LETTER_SCHEMA_PATH = "bundled/dead-letter.avsc"

DESTINATIONS = ["output", "validation_error", "dead_letter"]


def load_job_config(job_properties: DataFrame) -> DataFrame:
    """One configuration row per job; the highest line of a repeated property wins.

    Values are kept exactly. ``topics`` splits ``input-topics`` at every comma, keeping empty
    and space-padded pieces as they are.
    """
    def latest(prop: str):
        return F.max(F.when(F.col("name") == prop, F.struct("line", "value")))["value"]

    # copies of a (job, line) are identical, so the highest line's value needs no de-duplication
    return job_properties.groupBy("job").agg(
        F.when(latest("input-topics").isNotNull(), F.split(latest("input-topics"), ",", -1)).alias("topics"),
        *[latest(p).alias(c) for p, c in PROPERTY_COLUMNS.items()],
    )


def _destinations(config: DataFrame) -> DataFrame:
    """(job, destination, topic, schema path) for each destination whose topic is configured."""
    rows = F.array(
        F.struct(F.lit("output").alias("destination"), F.col("output_topic").alias("topic"),
                 F.col("avro_file").alias("path")),
        F.struct(F.lit("validation_error").alias("destination"), F.col("validation_error_topic").alias("topic"),
                 F.lit(VALIDATION_ERROR_SCHEMA_PATH).alias("path")),
        F.struct(F.lit("dead_letter").alias("destination"), F.col("dead_letter_topic").alias("topic"),
                 F.lit(DEAD_LETTER_SCHEMA_PATH).alias("path")),
    )
    return (
        config.select("job", F.inline(rows))
        .where(F.col("topic").isNotNull())
        .withColumn("subject", F.concat(F.col("topic"), F.lit("-value")))
    )


def registry_coverage(tables: ConfigTables) -> DataFrame:
    """For each job destination: how many registry ids hold the schema it writes.

    A registry row matches when its subject is ``<topic>-value`` and its schema equals the
    written schema as JSON. ``schema_id`` is set only when exactly one id matches;
    ``latest_id`` is the id of the subject's highest version.
    """
    return _coverage(tables, load_job_config(tables.job_properties))


def _coverage(tables: ConfigTables, config: DataFrame) -> DataFrame:
    dests = _destinations(config)
    files = tables.schema_files.select(
        "path", canonical_json(F.col("content")).alias("written_json"))
    registry = tables.schema_registry.dropDuplicates(["subject", "version"]).select(
        "subject", "version", "schema_id", canonical_json(F.col("schema")).alias("registered_json"))
    latest = registry.groupBy("subject").agg(F.max_by("schema_id", "version").alias("latest_id"))
    written = dests.join(files, "path", "left")
    matches = (
        written.join(registry, "subject", "left")
        .groupBy("job", "destination", "subject")
        .agg(F.count_distinct(F.when(F.col("registered_json") == F.col("written_json"), F.col("schema_id"))).alias("ids"),
            F.max(F.when(F.col("registered_json") == F.col("written_json"), F.col("schema_id"))).alias("any_id"))
    )
    return matches.join(latest, "subject", "left").select(
        "job", "destination", "subject",
        F.col("ids").cast("long").alias("ids"),
        F.when(F.col("ids") == 1, F.col("any_id")).cast("int").alias("schema_id"),
        F.col("latest_id").cast("int").alias("latest_id"),
    )


def schema_drift(tables: ConfigTables) -> DataFrame:
    """Registry versions newer than the one a job writes, and the fields each adds or drops.

    For every job destination whose written schema is registered under its subject, each later
    version of the subject is listed with the field names it adds and drops relative to the
    written schema. Destinations that keep up with their subject give no rows; one whose schema
    is not registered at all lists every version against version 0.
    """
    fields_of = "struct<fields: array<struct<name: string>>>"
    config = load_job_config(tables.job_properties)
    dests = _destinations(config).join(
        tables.schema_files.select("path", F.col("content").alias("written")), "path", "left")
    registry = tables.schema_registry.dropDuplicates(["subject", "version"]).select(
        "subject", "version", "schema_id", "schema")
    pairs = dests.join(registry, "subject").withColumns({
        "matches": canonical_json(F.col("schema")) == canonical_json(F.col("written")),
        "written_fields": F.transform(F.from_json("written", fields_of)["fields"], lambda f: f["name"]),
        "version_fields": F.transform(F.from_json("schema", fields_of)["fields"], lambda f: f["name"]),
    })
    written_version = pairs.groupBy("job", "destination").agg(
        F.coalesce(F.max(F.when(F.col("matches"), F.col("version"))), F.lit(0)).alias("written_version"))
    newer = pairs.join(written_version, ["job", "destination"]).where(F.col("version") > F.col("written_version"))
    return newer.select(
        "job", "destination", "subject", "written_version", "version", "schema_id",
        F.array_except(F.coalesce("version_fields", F.array().cast("array<string>")),
                       F.coalesce("written_fields", F.array().cast("array<string>"))).alias("added_fields"),
        F.array_except(F.coalesce("written_fields", F.array().cast("array<string>")),
                       F.coalesce("version_fields", F.array().cast("array<string>"))).alias("dropped_fields"),
    )


def check_job_startup(tables: ConfigTables) -> DataFrame:
    """Whether each job can start, and if not the first reason, in check order.

    MISSING_PROPERTY, MISSING_FILE, BAD_XSD, BAD_STYLESHEET, BAD_AVRO_SCHEMA, NO_SCHEMA_ID.
    """
    return _startup(tables).select("job", "ok", "reason", "detail")


def _schema_bundle(schema_files: DataFrame) -> DataFrame:
    """Path and content of every XSD in turn, for schemas that include others."""
    files = F.array_sort(F.collect_list(F.concat_ws("\0", "path", "content")))
    return schema_files.where(F.col("kind") == "xsd").groupBy("kind").agg(F.array_join(files, "\0").alias("bundle"))


def _startup(tables: ConfigTables, names: list[str] | None = None) -> DataFrame:
    """Per job: its configuration, the start-up verdict, artefact texts and destination ids.

    Everything a job needs to start comes out of this one query, so starting a job costs one
    pass over the configuration tables. With ``names`` only those jobs are checked.
    """
    jvm.ensure_registered(tables.spark)
    props = tables.job_properties
    if names is not None:
        props = props.where(F.col("job").isin(names))
    config = load_job_config(props)
    missing_prop = F.coalesce(*[
        F.when(F.col("topics").isNull() if p == "input-topics" else F.col(PROPERTY_COLUMNS[p]).isNull(), F.lit(p))
        for p in REQUIRED_PROPERTIES
    ])
    files = F.array(
        F.struct(F.lit(1).alias("ord"), F.lit("xsd").alias("kind"), F.col("xsd_file").alias("path")),
        F.struct(F.lit(2).alias("ord"), F.lit("xslt").alias("kind"), F.col("xsl_file").alias("path")),
        F.struct(F.lit(3).alias("ord"), F.lit("avsc").alias("kind"), F.col("avro_file").alias("path")),
        F.struct(F.lit(4).alias("ord"), F.lit("bundled").alias("kind"), F.lit(VALIDATION_ERROR_SCHEMA_PATH).alias("path")),
        F.struct(F.lit(5).alias("ord"), F.lit("bundled").alias("kind"), F.lit(DEAD_LETTER_SCHEMA_PATH).alias("path")),
    )
    artefacts = (
        config.select("job", F.inline(files))
        .where(F.col("path").isNotNull())
        .join(tables.schema_files.select("path", "content"), "path", "left")
        .join(_schema_bundle(tables.schema_files), "kind", "left")
        .withColumn("content", F.when(F.col("content").contains("schemaLocation") & F.col("bundle").isNotNull(),
                                      F.concat_ws("\0", "path", "content", "bundle")).otherwise(F.col("content")))
        .withColumn("problem", F.when(F.col("content").isNotNull() & (F.col("ord") <= 3),
                                      jvm.artefact_problem(F.col("kind"), F.col("content"))))
    )
    file_checks = artefacts.groupBy("job").agg(
        F.min(F.when(F.col("content").isNull() & (F.col("ord") <= 3), F.struct("ord", "path"))).alias("missing"),
        F.min(F.when(F.col("problem").isNotNull(), F.struct("ord", "path", "problem"))).alias("bad"),
        *[F.max(F.when(F.col("ord") == i, F.col("content"))).alias(name)
          for i, name in enumerate(["xsd", "xslt", "avsc", "ve_avsc", "dl_avsc"], start=1)],
    )
    ids = _coverage(tables, config).groupBy("job").agg(
        F.min(F.when(F.col("ids") != 1, F.col("subject"))).alias("no_id_subject"),
        *[F.max(F.when(F.col("destination") == d, F.col("schema_id"))).alias(f"{d}_id") for d in DESTINATIONS],
    )
    checked = config.join(file_checks, "job", "left").join(ids, "job", "left").withColumns({
        "missing_prop": missing_prop,
        "missing_path": F.col("missing.path"),
        "bad_ord": F.col("bad.ord"),
        "bad_detail": F.concat_ws(": ", F.col("bad.path"), F.col("bad.problem")),
    })
    bad_reason = {1: "BAD_XSD", 2: "BAD_STYLESHEET", 3: "BAD_AVRO_SCHEMA"}
    reason = (
        F.when(F.col("missing_prop").isNotNull(), F.lit("MISSING_PROPERTY"))
        .when(F.col("missing_path").isNotNull(), F.lit("MISSING_FILE"))
        .when(F.col("bad_ord").isNotNull(),
              F.element_at(F.create_map(*[x for k, v in bad_reason.items() for x in (F.lit(k), F.lit(v))]),
                           F.col("bad_ord")))
        .when(F.col("no_id_subject").isNotNull(), F.lit("NO_SCHEMA_ID"))
    )
    detail = (
        F.when(F.col("missing_prop").isNotNull(), F.concat(F.lit("property "), F.col("missing_prop"), F.lit(" is not set")))
        .when(F.col("missing_path").isNotNull(), F.concat(F.lit("file "), F.col("missing_path"), F.lit(" does not exist")))
        .when(F.col("bad_ord").isNotNull(), F.col("bad_detail"))
        .when(F.col("no_id_subject").isNotNull(),
              F.concat(F.lit("subject "), F.col("no_id_subject"), F.lit(" has no single id for the written schema")))
    )
    return checked.select(
        "job", reason.isNull().alias("ok"), reason.alias("reason"), detail.alias("detail"),
        "topics", "output_topic", "validation_error_topic", "dead_letter_topic",
        "xsd", "xslt", "avsc", "ve_avsc", "dl_avsc", *[f"{d}_id" for d in DESTINATIONS],
    )


@dataclass(frozen=True)
class Job:
    """A started job: its topics, compiled-once artefact texts, schemas and destination ids."""

    name: str
    topics: tuple[str, ...]
    xsd: str
    xslt: str
    output_schema: RecordSchema
    validation_error_schema: RecordSchema
    dead_letter_schema: RecordSchema
    output_topic: str
    validation_error_topic: str
    dead_letter_topic: str
    output_schema_id: int
    validation_error_schema_id: int
    dead_letter_schema_id: int


class JobCannotStart(RuntimeError):
    def __init__(self, job: str, reason: str | None, detail: str | None):
        super().__init__(f"job {job} cannot start: {reason} ({detail})")
        self.job, self.reason, self.detail = job, reason, detail


def start_jobs(tables: ConfigTables, names: list[str] | None = None, with_ids: bool = True) -> tuple[list[Job], list[tuple]]:
    """Load every named job (all jobs when None) that passes the start-up checks.

    Returns the started jobs and (job, reason, detail) for each job that cannot start. Only the
    configuration rows of these jobs reach the driver. Without ``with_ids`` a job also starts
    when a schema it writes has no registry id, for output that carries none.
    """
    status = _startup(tables, names).collect()
    starting = [r for r in status if r.ok or (r.reason == "NO_SCHEMA_ID" and not with_ids)]
    failed = [(r.job, r.reason, r.detail) for r in status if r not in starting]
    if names is not None:
        failed += [(n, "UNKNOWN_JOB", "no property lines") for n in names if n not in {r.job for r in status}]
    jobs = [
        Job(
            name=r.job,
            topics=tuple(r.topics),
            xsd=r.xsd,
            xslt=r.xslt,
            output_schema=parse_record_schema(r.avsc),
            validation_error_schema=parse_record_schema(r.ve_avsc),
            dead_letter_schema=parse_record_schema(r.dl_avsc),
            output_topic=r.output_topic,
            validation_error_topic=r.validation_error_topic,
            dead_letter_topic=r.dead_letter_topic,
            output_schema_id=r.output_id,
            validation_error_schema_id=r.validation_error_id,
            dead_letter_schema_id=r.dead_letter_id,
        )
        for r in starting
    ]
    return jobs, failed


def start_job(tables: ConfigTables, name: str, with_ids: bool = True) -> Job:
    """Load one job, refusing to start when its start-up checks fail."""
    jobs, failed = start_jobs(tables, [name], with_ids)
    if failed:
        raise JobCannotStart(*failed[0])
    return jobs[0]
