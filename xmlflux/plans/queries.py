"""Ready-to-run jobs: each takes a session and a data folder and returns its result.

The data folder holds the broker dump (``xml_messages``), the consumer-group commits and the
three configuration tables. Jobs that publish or materialise something write it under the
session's shared checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

import contextlib
import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.functions.avro import encode_record, frame
from xmlflux.operators import convert as stages
from xmlflux.operators import route
from xmlflux.operators.asof import as_known_at
from xmlflux.operators.jobs import assign_jobs, spread_for_parsing
from xmlflux.operators.merges import follow_merges
from xmlflux.operators.reshape import ORDER_PATHS, holdings_long_form as explode_holdings
from xmlflux.operators.reshape import reshape_xpath as reshape_by_paths
from xmlflux.plans import drafts, log, reports
from xmlflux.plans.runs import Run, run_all_jobs, run_job, validate_all_jobs
from xmlflux.session import scratch_path, written
from xmlflux.sources import config, sinks
from xmlflux.sources.tables import ConfigTables, messages, read_table
from xmlflux.streaming.convert import read_message_stream, start_convert_stream, start_hourly_route_counts
from xmlflux.streaming.topics import read_log, start_publish_stream

LOG = logging.getLogger(__name__)

ORDERS_JOB = "orders-convert"
ACCOUNTS_JOB = "accounts-convert"
POSITIONS_JOB = "positions-convert"
COMPACTED_TOPIC = "accounts"
RECORD = ["topic", "partition", "offset"]


def _source() -> list:
    return [F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset")]


def _job_records(spark: SparkSession, data_dir: str, job: str) -> tuple[config.Job, DataFrame]:
    started = config.start_job(ConfigTables(spark, data_dir), job)
    return started, spread_for_parsing(assign_jobs(messages(spark, data_dir), [started]))


# --- configuration ----------------------------------------------------------------------------

def load_job_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """One configuration row per job from its property lines; the highest line of a property wins."""
    return config.load_job_config(ConfigTables(spark, data_dir).job_properties)


def check_job_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each job can start and, if not, the first failing check, so broken jobs never read input."""
    return config.check_job_startup(ConfigTables(spark, data_dir))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job destination, how many registry ids hold the schema it writes, and which one is used."""
    return config.registry_coverage(ConfigTables(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry versions newer than the schema each job destination writes, with added and dropped fields."""
    return config.schema_drift(ConfigTables(spark, data_dir))


# --- reading and decoding ---------------------------------------------------------------------

def read_topics(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Records of the job's topics, one row per (topic, partition, offset); resends stay."""
    _, records = _job_records(spark, data_dir, job)
    return records.drop("job").distinct()


def decode_messages(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Key and value of the job's records as UTF-8 text, ill-formed bytes replaced by U+FFFD."""
    _, records = _job_records(spark, data_dir, job)
    return stages.decode(records).select(*RECORD, "key_text", "value_text").distinct()


def flag_null_payloads(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Which of the job's records are tombstones, failing validation before any parser sees them."""
    _, records = _job_records(spark, data_dir, job)
    return stages.flag_null_payloads(stages.decode(records)).select(*RECORD, "null_payload").distinct()


def with_status(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The job's decoded records, each starting unvalidated with an empty error list."""
    _, records = _job_records(spark, data_dir, job)
    decoded = stages.decode(records).select(*RECORD, "key_text", "value_text").distinct()
    return stages.with_status(decoded)


# --- stages -----------------------------------------------------------------------------------

def _validated(spark: SparkSession, data_dir: str, job: str) -> tuple[config.Job, DataFrame]:
    started, records = _job_records(spark, data_dir, job)
    return started, stages.validate(stages.decode(records), [started])


def validate_xml(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Each record's verdict against the job's XSD, with NULL_PAYLOAD or INVALID_XML for failures."""
    _, validated = _validated(spark, data_dir, job)
    return validated.select(*RECORD, "is_valid", F.col("v_code").alias("code")).distinct()


def filter_invalid(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The job's records that failed validation, with their code and payload text."""
    _, validated = _validated(spark, data_dir, job)
    return route.filter_invalid(validated).select(*RECORD, F.col("v_code").alias("code"), "value_text").distinct()


def transform_xml(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The stylesheet result of each valid record, or its old payload when it failed or was invalid."""
    started, validated = _validated(spark, data_dir, job)
    transformed = stages.transform(validated, [started])
    return transformed.select(*RECORD, "transformed", F.col("t_failed").alias("failed")).distinct()


def split_transformed(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Whether each record goes on to binding or to the dead letters after the stylesheet."""
    started, validated = _validated(spark, data_dir, job)
    return route.split_transformed(stages.transform(validated, [started])).select(*RECORD, "branch").distinct()


def flatten_xml(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """(pos, name, text) of each child of the stylesheet result's root, for accepted records."""
    started, validated = _validated(spark, data_dir, job)
    flat = stages.flatten(stages.transform(validated, [started]))
    return flat.select(*RECORD, F.posexplode("pairs").alias("p", "pair")).select(
        *RECORD, (F.col("p") + 1).cast("int").alias("pos"), F.col("pair.name").alias("name"),
        F.col("pair.text").alias("text")).distinct()


def _run(spark: SparkSession, data_dir: str, job: str) -> Run:
    return run_job(spark, data_dir, job)


def bind_record(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The bound Avro record of each record that reached binding, or the binding failure's code."""
    run = _run(spark, data_dir, job)
    bound = run.converted.where(stages.reaches_bind())
    record = F.when(F.col("b_code").isNull(), route.record_struct(run.jobs[0]))
    return bound.select(*RECORD, F.col("b_code").alias("code"), record.alias("record")).distinct()


def split_bound(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Whether each bound record is published or sent to the dead letters."""
    run = _run(spark, data_dir, job)
    return route.split_bound(run.converted).select(*RECORD, "branch").distinct()


def error_chain(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Every failure of each record, with the stylesheet applied even to invalid payloads."""
    started, validated = _validated(spark, data_dir, job)
    transformed = stages.transform(validated, [started], all_records=True)
    bound = stages.bind(stages.flatten(transformed), [started])
    errors = stages.error_list(bound, with_messages=False)
    return bound.select(*RECORD, errors.alias("errors")).distinct().select(
        *RECORD, "errors", F.try_element_at("errors", F.lit(1))["stage"].alias("primary_stage"),
        F.try_element_at("errors", F.lit(1))["code"].alias("primary_code"))


def accumulate_errors(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Every failure of each record with its message; the first is the primary one.

    As in ``error_chain`` the stylesheet also runs on invalid payloads, so one record can carry
    a validation and a transformation failure; the error records publish only the primary.
    """
    started, validated = _validated(spark, data_dir, job)
    bound = stages.bind(stages.flatten(stages.transform(validated, [started], all_records=True)), [started])
    errors = stages.error_list(bound, with_messages=True)
    primary = F.try_element_at("errors", F.lit(1))
    return bound.select(*RECORD, errors.alias("errors")).distinct().select(
        *RECORD, "errors", primary["stage"].alias("primary_stage"), primary["code"].alias("primary_code"),
        primary["message"].alias("primary_message"))


def unwrap_record(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Converted records as key plus record, with no status columns left."""
    return output_records(spark, data_dir, job)


def observe_routes(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Run the job once with per-route counters attached and return the counters it observed."""
    run = _run(spark, data_dir, job)
    observation = Observation("routes")
    route.observe_routes(run.published(), run.jobs, observation).write.format("noop").mode("overwrite").save()
    rows = []
    for name, n in observation.get.items():
        dest, stage, code = name.split("|")
        rows.append((job, dest, stage or None, code or None, int(n)))
    return spark.createDataFrame(rows, "job STRING, dest_topic STRING, stage STRING, code STRING, n BIGINT")


def reshape_xpath(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Flat order fields lifted from fixed paths of each valid order document, without a stylesheet."""
    _, validated = _validated(spark, data_dir, job)
    return reshape_by_paths(validated, ORDER_PATHS).select(*RECORD, *ORDER_PATHS).distinct()


def holdings_long_form(spark: SparkSession, data_dir: str, job: str = POSITIONS_JOB) -> DataFrame:
    """One row per holding of each valid position document, in document order."""
    _, validated = _validated(spark, data_dir, job)
    return explode_holdings(validated).select(*_source(), "pos", "account", "as_of", "code", "units").distinct()


# --- error and output records -----------------------------------------------------------------

def validation_error_records(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The validation-error record (error text, original key) of each invalid record."""
    _, validated = _validated(spark, data_dir, job)
    return route.validation_error_records(validated).select(
        *RECORD, F.col("key_text").alias("key"), "ValidationError", "OriginalMessageKey").distinct()


def _dead_letters(run: Run) -> DataFrame:
    return route.dead_letter_records(run.converted).select(
        *RECORD, F.col("key_text").alias("key"), "stage", "code", "Exception", "OriginalMessageKey")


def dead_letter_records(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The dead-letter record (error text, original key) of each record that failed any stage."""
    return _dead_letters(_run(spark, data_dir, job)).distinct()


def merge_dead_letters(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Dead letters of the validate-or-transform branch and of the bind branch, as one stream.

    The dead letters are converted once and kept as a table under the checkpoint folder; both
    branches read it, so the union does not convert every record twice.
    """
    path = scratch_path(spark, "dead-letters")
    _dead_letters(_run(spark, data_dir, job)).distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    early = rows.where(F.col("stage").isin("validate", "transform"))
    late = rows.where(F.col("stage") == "bind")
    return route.merge_dead_letters(early, late)


def error_reason_text(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Each failed record's error text as its error records carry it, with line and column."""
    rows = _dead_letters(_run(spark, data_dir, job))
    pos = r"lineNumber: (\d+); columnNumber: (\d+)"
    return rows.select(
        *RECORD, "key", "stage", "code", F.col("Exception").alias("message"),
        F.nullif(F.regexp_extract("Exception", pos, 1), F.lit("")).try_cast("int").alias("line"),
        F.nullif(F.regexp_extract("Exception", pos, 2), F.lit("")).try_cast("int").alias("column"),
    ).distinct()


def output_records(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The job's converted records as key plus typed record; records with equal keys all stay."""
    run = _run(spark, data_dir, job)
    out = run.converted.where(F.col("stage").isNull())
    return out.select(
        F.col("key_text").alias("key"), *_source(), route.record_struct(run.jobs[0]).alias("record")).distinct()


def _output_bodies(run: Run) -> DataFrame:
    job = run.jobs[0]
    values = [F.col("values")[i] for i in range(len(job.output_schema.fields))]
    return run.converted.where(F.col("stage").isNull()).select(
        *_source(), encode_record(values, job.output_schema).alias("body"))


def encode_avro(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The Avro binary body of each converted record under the job's writer schema."""
    return _output_bodies(_run(spark, data_dir, job)).distinct()


def attach_schema_id(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Each encoded record framed with byte 0 and its output subject's four-byte registry id."""
    run = _run(spark, data_dir, job)
    sid = F.lit(run.jobs[0].output_schema_id)
    return _output_bodies(run).select(
        "src_topic", "src_partition", "src_offset", sid.cast("int").alias("schema_id"),
        frame(sid, F.col("body")).alias("value")).distinct()


# --- whole jobs -------------------------------------------------------------------------------

PUBLISHED_COLUMNS = ["dest_topic", "src_topic", "src_partition", "src_offset", "key", "stage", "code",
                     "schema_id", "value"]
PUBLISHED_SCHEMA = ("job STRING, dest_topic STRING, src_topic STRING, src_partition INT, src_offset BIGINT, key STRING, "
                    "stage STRING, code STRING, schema_id INT, value BINARY")


def publish_run(spark: SparkSession, run: Run, name: str, with_job: bool = False) -> DataFrame:
    """Write every destination of a run in one pass and return the published rows, read back.

    The rows go to one folder partitioned by destination topic, each carrying the broker
    record's key bytes and headers besides the published columns. Per-route counters are
    collected while writing and logged.
    """
    root = scratch_path(spark, name)
    observation = Observation("routes")
    rows = route.observe_routes(run.published(with_job=with_job, broker_columns=True), run.jobs, observation)
    rows.write.mode("overwrite").partitionBy("dest_topic").parquet(root)
    LOG.info("%s routes: %s", name, {k: v for k, v in observation.get.items() if v})
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(root).select(*(["job"] if with_job else []), *PUBLISHED_COLUMNS)


def convert_and_route(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Run the job in batch: write its output, validation-error and dead-letter topics, return their rows."""
    return publish_run(spark, _run(spark, data_dir, job), "convert-and-route")


def convert_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job that can start over one scan of the dump and write all their topics.

    Jobs that cannot start are logged with their reason and add no rows.
    """
    run = run_all_jobs(spark, data_dir)
    for name, reason, detail in run.not_started:
        LOG.warning("job %s not started: %s: %s", name, reason, detail)
    if not run.jobs:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return publish_run(spark, run, "convert-all-jobs", with_job=True)


def convert_to_json(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Run the job with JSON text for values, for consumers without a schema registry; no ids are needed."""
    started = config.start_job(ConfigTables(spark, data_dir), job, with_ids=False)
    records = assign_jobs(messages(spark, data_dir), [started])
    run = Run([started], [], stages.convert(spread_for_parsing(records), [started]), encode=route.json_value)
    return publish_run(spark, run, "convert-to-json").drop("schema_id")


def convert_by_paths(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """The job with its stylesheet replaced by fixed XPath fields; only validation can fail."""
    started, validated = _validated(spark, data_dir, job)
    fields = {f.name: ORDER_PATHS[f.name] for f in started.output_schema.fields}
    reshaped = reshape_by_paths(validated, fields)
    converted = reshaped.withColumns({
        "values": F.array(*fields).cast("array<string>"),
        "stage": F.when(~F.col("is_valid"), F.lit("validate")),
        "code": F.col("v_code"),
        "message": F.col("v_message"),
    })
    routed = route.destination_columns(route.routes(converted), [started])
    return routed.select(*route.routed_columns(), route.encoded_value([started]).alias("value")).distinct()


# Columns of each run report, for the empty result when no job can start.
REPORT_COLUMNS = {
    "route_counts": "job STRING, dest_topic STRING, stage STRING, code STRING, n BIGINT",
    "routing_invariants": "job STRING, records BIGINT, outputs BIGINT, validation_errors BIGINT, "
                          "dead_letters BIGINT, holds_total BOOLEAN, holds_subset BOOLEAN",
    "dead_letter_summary": "job STRING, stage STRING, code STRING, n BIGINT, distinct_keys BIGINT, "
                           "first_ts TIMESTAMP, last_ts TIMESTAMP",
    "field_fill_rates": "job STRING, field STRING, records BIGINT, null_n BIGINT, empty_n BIGINT, filled_n BIGINT",
    "validation_breakdown": "job STRING, reason STRING, n BIGINT",
    "unknown_field_counts": "job STRING, name STRING, n BIGINT",
    "error_patterns": "job STRING, stage STRING, code STRING, line INT, column INT, pattern STRING, n BIGINT, "
                      "distinct_keys BIGINT",
}


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = validate_all_jobs(spark, data_dir) if name == "validation_breakdown" else run_all_jobs(spark, data_dir)
    if not run.jobs:
        return spark.createDataFrame([], REPORT_COLUMNS[name])
    return getattr(reports, name)(run)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows per job, destination, failure stage and failure code."""
    return _report(spark, data_dir, "route_counts")


def routing_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per started job, whether records read = outputs + dead letters and validation errors ⊆ dead letters."""
    return _report(spark, data_dir, "routing_invariants")


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per job, stage and code with counts, distinct keys and source time range."""
    return _report(spark, data_dir, "dead_letter_summary")


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and output field, how many published records leave it null, empty or filled."""
    return _report(spark, data_dir, "field_fill_rates")


def validation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's records by validation outcome: the first reason class that applies, or VALID."""
    return _report(spark, data_dir, "validation_breakdown")


def unknown_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, how many records' stylesheet results carry each child name the schema lacks."""
    return _report(spark, data_dir, "unknown_field_counts")


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of all jobs by failure, parser position and masked message class."""
    return _report(spark, data_dir, "error_patterns")


def stale_keys(spark: SparkSession, data_dir: str, jobs: tuple[str, ...] = (ACCOUNTS_JOB, POSITIONS_JOB)) -> DataFrame:
    """Keys whose published data is out of date, as every message since the last good one failed.

    For jobs whose messages replace what was known of their key. The narrow outcome of each record
    is written once, so that records are converted once and no window holds all of a hot key.
    """
    started, _ = config.start_jobs(ConfigTables(spark, data_dir), list(jobs))
    if not started:
        return spark.createDataFrame([], "job STRING, key STRING, failures BIGINT, first_failed_ts TIMESTAMP, "
                                         "last_stage STRING, last_code STRING, settled_ts TIMESTAMP")
    converted = stages.convert(spread_for_parsing(assign_jobs(messages(spark, data_dir), started)), started)
    settles = F.col("stage").isNull() | F.col("value").isNull()
    path = scratch_path(spark, "key-outcomes")
    converted.where(F.col("key_text").isNotNull()).select(
        "job", F.col("key_text").alias("key"), F.struct("timestamp", *RECORD).alias("at"), settles.alias("settles"),
        "stage", "code").distinct().write.parquet(path)
    outcomes = spark.read.parquet(path)
    settled = outcomes.where("settles").groupBy("job", "key").agg(F.max("at").alias("settled"))
    failed = outcomes.where("not settles").join(settled, ["job", "key"], "left").where("settled is null or at > settled")
    last = F.max(F.struct("at", "stage", "code"))
    return failed.groupBy("job", "key").agg(
        F.count("*").alias("failures"), F.min("at")["timestamp"].alias("first_failed_ts"), last["stage"].alias("last_stage"),
        last["code"].alias("last_code"), F.max("settled")["timestamp"].alias("settled_ts"))


def resume_from_commits(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB,
                        commit_log: str | None = None) -> DataFrame:
    """Convert only records at or after the job's commit in force per partition, then commit.

    The commit in force is the group's latest commit of the partition (larger offset on ties).
    After the published rows are written, the next offset of every partition read is appended
    to ``commit_log`` as the group's new commit, which the next run with that folder starts from.
    """
    started = config.start_job(ConfigTables(spark, data_dir), job)
    history = read_table(spark, data_dir, "committed_offsets")
    if commit_log:
        with contextlib.suppress(AnalysisException):  # the first run makes the folder
            history = history.unionByName(spark.read.schema(history.schema).parquet(commit_log))
    commits = (
        log.latest_commits(history)
        .where(F.col("group_id") == job).drop("group_id")
    )
    records = assign_jobs(messages(spark, data_dir), [started])
    resumed = records.join(commits, ["topic", "partition"], "left").where(
        F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).drop("committed")
    run = Run([started], [], stages.convert(spread_for_parsing(resumed), [started]))
    published = publish_run(spark, run, "resume-from-commits")
    # commit only after the published rows are written
    next_offsets = resumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    next_offsets.select(F.lit(job).alias("group_id"), "topic", "partition", "committed_offset",
                        F.current_timestamp().alias("commit_ts"), F.lit(None).cast("string").alias("metadata")) \
        .write.mode("append").parquet(commit_log or scratch_path(spark, "commits"))
    return published


# --- publishing -------------------------------------------------------------------------------

def _publish(spark: SparkSession, data_dir: str, job: str, kind: str, topics: str | None, run_id: str) -> DataFrame:
    """Write one destination of a run to its topic folder and read the topic back."""
    run = _run(spark, data_dir, job)
    routed = route.destination_columns(route.routes(run.converted), run.jobs)
    rows = routed.where(F.col("route") == kind).select(
        "dest_topic", "key", route.encoded_value(run.jobs).alias("value"), "headers", *RECORD
    ).distinct().select(F.col("dest_topic").alias("topic"), "key", "value", "headers")
    root = topics or scratch_path(spark, "topics")
    sinks.write_topics(rows, root, run_id)
    dest = {route.OUTPUT: run.jobs[0].output_topic, route.VALIDATION_ERROR: run.jobs[0].validation_error_topic,
            route.DEAD_LETTER: run.jobs[0].dead_letter_topic}[kind]
    return sinks.read_topic(spark, root, dest)


def write_records(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB, topics: str | None = None,
                  run_id: str = "0") -> DataFrame:
    """Publish the job's converted records to its output topic folder and read the topic back."""
    return _publish(spark, data_dir, job, route.OUTPUT, topics, run_id)


def write_validation_errors(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB, topics: str | None = None,
                            run_id: str = "0") -> DataFrame:
    """Publish the job's validation-error records to their topic folder and read it back."""
    return _publish(spark, data_dir, job, route.VALIDATION_ERROR, topics, run_id)


def write_dead_letters(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB, topics: str | None = None,
                       run_id: str = "0") -> DataFrame:
    """Publish the job's dead-letter records to their topic folder and read it back."""
    return _publish(spark, data_dir, job, route.DEAD_LETTER, topics, run_id)


def write_avro_files(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Write the job's output records, and each error destination's records, as Avro files."""
    run = _run(spark, data_dir, job)
    started = run.jobs[0]
    root = scratch_path(spark, "avro")
    # one compact, de-duplicated projection feeds all three writes; the payloads are not kept
    key = route.original_key(F.col("key_text"))
    compact = run.converted.select(
        *RECORD, "stage", "is_valid", route.record_struct(started).alias("r"),
        F.col("v_message").alias("ValidationError"), F.col("message").alias("Exception"),
        key.alias("OriginalMessageKey"),
    ).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_avro_files(compact.where(F.col("stage").isNull()).select("r.*"),
                               f"{root}/{started.output_topic}", started.output_schema.text)
        sinks.write_avro_files(compact.where(~F.col("is_valid")), f"{root}/{started.validation_error_topic}",
                               started.validation_error_schema.text)
        sinks.write_avro_files(compact.where(F.col("stage").isNotNull()), f"{root}/{started.dead_letter_topic}",
                               started.dead_letter_schema.text)
    finally:
        compact.unpersist()
    return sinks.read_avro_files(spark, f"{root}/{started.output_topic}")


# --- streaming --------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    # a stream can't take the path of a single file, but a pattern matches the dump as a file and as a folder
    return read_message_stream(spark, f"{data_dir.rstrip('/')}/xml_messages.parque[t]", files_per_batch)


def convert_stream(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB, files_per_batch: int | None = None) -> DataFrame:
    """Run the job as a stream over everything available, then read its output folder."""
    root = scratch_path(spark, "convert-stream")
    query = start_convert_stream(_stream_source(spark, data_dir, files_per_batch), spark, data_dir, job,
                                 f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/out").select(*PUBLISHED_COLUMNS)


def publish_stream(spark: SparkSession, data_dir: str, job: str = ORDERS_JOB, log: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append the job's messages to lasting topics as a stream, and read all that these hold.

    ``log`` is the topics' folder, which later runs add to; by default a new one.
    """
    log = log or scratch_path(spark, "topic-log")
    start_publish_stream(_stream_source(spark, data_dir, files_per_batch), spark, data_dir, job, log,
                         scratch_path(spark, "publish-stream")).awaitTermination()
    return read_log(spark, log)


def hourly_route_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream all jobs and count published rows per job, destination and UTC hour of the source record."""
    root = scratch_path(spark, "hourly-route-counts")
    query = start_hourly_route_counts(_stream_source(spark, data_dir, files_per_batch), spark, data_dir,
                                      f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def resolve_merged_accounts(spark: SparkSession, data_dir: str, job: str = ACCOUNTS_JOB) -> DataFrame:
    """The account that each merged number now stands for, so that reports can combine their records.

    Merge requests are valid documents that conversion rejects. The last request for an account counts.
    """
    _, validated = _validated(spark, data_dir, job)
    child = "/*/*[local-name()='{}']"
    texts = jvm.xpath_strings(F.col("value_text"), ["/*/@kind", child.format("account"), child.format("mergedInto"),
                                                    f"count({child.format('mergedInto')})"])
    requests = validated.where("is_valid").select("timestamp", "partition", "offset", "topic", texts.alias("t")).where("t[0] = 'MERGE' and t[3] <> '0'")
    last = F.max(F.struct("timestamp", "partition", "offset", "topic", F.col("t")[2].alias("into")))
    return follow_merges(requests.groupBy(F.col("t")[1].alias("account")).agg(last["into"].alias("merged_into")))


# --- the broker log ---------------------------------------------------------------------------

def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated log as a table and read it back."""
    path = scratch_path(spark, "deduplicated-log")
    log.dedupe_redelivered(messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than an hour older than a record at a lower offset of their partition."""
    return log.late_records(messages(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest message keys of each topic, keys compared as exact bytes."""
    return log.hot_keys(messages(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and UTC day within 5%, with exact record counts."""
    return log.approx_distinct_keys(messages(spark, data_dir))


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile payload bytes per topic, with exact count and maximum."""
    return log.payload_size_quantiles(messages(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's share of its topic and its busiest key, to size conversion parallelism."""
    return log.partition_skew(messages(spark, data_dir))


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of records a producer resent: equal key and value at consecutive offsets."""
    return log.producer_resends(messages(spark, data_dir))


def compact_topic(spark: SparkSession, data_dir: str, topic: str = COMPACTED_TOPIC) -> DataFrame:
    """The topic as log compaction leaves it: the latest value per partition and key."""
    return log.compact_topic(messages(spark, data_dir), topic)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group's commit in force trails the end of each partition's log."""
    return log.consumer_lag(read_table(spark, data_dir, "committed_offsets"), messages(spark, data_dir))


def quarantine_unsafe_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and read it back."""
    path = scratch_path(spark, "quarantine")
    log.quarantine_unsafe_payloads(messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def undecodable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value bytes are not UTF-8, or whose value starts with a byte-order mark."""
    return log.undecodable_payloads(messages(spark, data_dir))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that collide once padding and case are removed, with each variant's record count."""
    return log.key_variants(messages(spark, data_dir))


def root_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic by root element name and namespace, to find misrouted message types."""
    return log.root_element_counts(messages(spark, data_dir))


def profile_xml_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements and attributes of each topic's documents, as the basis for a new job's files."""
    return log.profile_xml_paths(messages(spark, data_dir))


def draft_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """First drafts of an XSD, a stylesheet and an Avro schema for the documents of each topic."""
    return drafts.draft_job_files(messages(spark, data_dir))
