"""Topics that last: complete broker records with offsets of their own, appended by any number of runs.

A log folder holds the topics of one job. Every append writes its messages and the source offsets
read so far to new folders, and then one small file that makes both count. A run that dies before
that has published nothing, and its folders are never read. As the log itself knows which source
records it holds, it makes no difference whether a batch is repeated after a failure, a whole run is
started again without its checkpoint, or copies of a record arrive months apart.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xmlflux.operators.convert import convert
from xmlflux.operators.jobs import assign_jobs, spread_for_parsing
from xmlflux.operators.offsets import RANGES, extended, outside
from xmlflux.operators.route import destination_columns, encoded_value, routes
from xmlflux.operators.scan import DEFAULT_BLOCK, numbered
from xmlflux.session import written
from xmlflux.sources.config import ConfigTables, Job, start_job

COMMITS = "version long, append string, topic string, partition int, next_offset long"
MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "headers", "timestamp", "src_topic", "src_partition", "src_offset"]
MESSAGES = ("partition int, offset long, key binary, value binary, headers array<struct<key:string,value:binary>>, "
            "timestamp timestamp, src_topic string, src_partition int, src_offset long, topic string, append string")


def _commits(spark: SparkSession, log: str) -> DataFrame:
    """(version, append, topic, partition, next_offset) of every append that counts."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{log}/commits")
    except AnalysisException:  # nothing was published yet
        return spark.createDataFrame([], COMMITS)


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """Every message the topics hold."""
    commits = _commits(spark, log)
    if commits.isEmpty():
        return spark.createDataFrame([], MESSAGES).select(*MESSAGE_COLUMNS)
    appended = commits.select("append").distinct()
    return spark.read.schema(MESSAGES).parquet(f"{log}/messages").join(appended, "append", "left_semi").select(*MESSAGE_COLUMNS)


def _messages(records: DataFrame, job: Job) -> DataFrame:
    """The job's messages with the source record's key, headers and time; copies of a record give one set."""
    routed = destination_columns(routes(convert(spread_for_parsing(records), [job])), [job])
    return routed.select(
        F.col("dest_topic").alias("topic"), "key", encoded_value([job]).alias("value"), "headers", "timestamp", "route",
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
    ).distinct()


def append_records(records: DataFrame, job: Job, log: str, partitions: int = 8) -> int:
    """Convert the records that the log doesn't hold yet and append their messages to its topics.

    Messages with equal keys go to one partition of a topic; those without a key are spread. A
    partition's offsets have no gaps, and messages of one source partition keep their order within an
    append. ``partitions`` counts when the log is new; later appends keep its number. One run at a time
    may append to a log. Returns the log's version, which rises with each append that adds something.
    """
    spark = records.sparkSession
    commits = _commits(spark, log)
    latest = commits.agg(F.max("version").alias("version"), F.max_by("append", "version").alias("append")).first()
    version = latest.version or 0
    held = spark.read.schema(RANGES).parquet(f"{log}/offsets/append={latest.append}") if version else spark.createDataFrame([], RANGES)
    records = assign_jobs(records, [job])
    fresh = written(outside(records, held), "fresh-offsets")
    if fresh.isEmpty():
        return version

    if version:
        ends = commits.where(F.col("version") == version).select("topic", "partition", "next_offset")
        partitions = ends.agg(F.max("partition")).first()[0] + 1
    else:
        topics = sorted({job.output_topic, job.validation_error_topic, job.dead_letter_topic})
        ends = spark.createDataFrame([(t, p, 0) for t in topics for p in range(partitions)], "topic string, partition int, next_offset long")
    source = fresh.toDF("src_topic", "src_partition", "src_offset")
    spread = F.when(F.col("key").isNull(), F.xxhash64("src_topic", "src_partition", "src_offset")).otherwise(F.xxhash64("key"))
    messages = written(_messages(records, job).join(source, source.columns, "left_semi").withColumns({
        "partition": F.pmod(spread, F.lit(partitions)).cast("int"), "block": F.floor(F.col("src_offset") / DEFAULT_BLOCK),
    }), "new-messages")
    placed = numbered(messages, ["topic", "partition"], ["src_topic", "src_partition", "block"], ["src_offset", "route"], "place")
    placed = placed.join(ends, ["topic", "partition"]).withColumn("offset", F.col("next_offset") + F.col("place"))

    append = uuid.uuid4().hex
    placed.select(*MESSAGE_COLUMNS).write.partitionBy("topic").parquet(f"{log}/messages/append={append}")
    extended(held, fresh).write.parquet(f"{log}/offsets/append={append}")
    counts = messages.groupBy("topic", "partition").agg(F.count("*").alias("n"))
    committed = ends.join(counts, ["topic", "partition"], "left").select(
        F.lit(version + 1).cast("long").alias("version"), F.lit(append).alias("append"), "topic", "partition",
        (F.col("next_offset") + F.coalesce("n", F.lit(0))).alias("next_offset"))
    committed.coalesce(1).write.mode("append").parquet(f"{log}/commits")  # one file: all of it counts, or nothing
    return version + 1


def start_publish_stream(stream: DataFrame, spark: SparkSession, config_dir: str, job: str, log: str,
                         checkpoint: str, once: bool = True, partitions: int = 8) -> StreamingQuery:
    """Keep appending a job's messages to the topics of ``log``; ``once`` stops when all input is read."""
    started = start_job(ConfigTables(spark, config_dir), job)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_records(batch, started, log, partitions)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()
