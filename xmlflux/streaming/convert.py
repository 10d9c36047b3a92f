"""Conversion as Structured Streaming queries over the broker dump read as files.

The same stages as the batch jobs run per micro-batch. Progress lives in the query's
checkpoint, so a stopped query resumes where it left off; the file sink's commit log makes the
output exactly-once. Verbatim copies of one broker record can arrive in different batches; the
ranges of source offsets published so far tell them apart (see ``streaming.arrivals``). Event time
is never used to drop anything, so late records are converted like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xmlflux.operators.convert import convert
from xmlflux.operators.jobs import assign_jobs
from xmlflux.operators.route import destination_columns, encoded_value, observe_routes, routes, routed_columns
from xmlflux.sources.config import ConfigTables, Job, start_job, start_jobs
from xmlflux.sources.tables import MESSAGE_SCHEMA
from xmlflux.streaming.arrivals import first_arrivals

PUBLISHED_ID = ["dest_topic", "src_topic", "src_partition", "src_offset"]


def read_message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Broker records arriving as Parquet files in a folder or matching a pattern, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def published_stream(stream: DataFrame, jobs: list[Job]) -> DataFrame:
    """Published rows of the started jobs, with the job and the source record's time."""
    routed = destination_columns(routes(convert(assign_jobs(stream, jobs), jobs)), jobs)
    cols = ["job", *routed_columns(), "timestamp", encoded_value(jobs).alias("value")]
    return routed.select(*cols)


def start_convert_stream(stream: DataFrame, spark: SparkSession, config_dir: str, job: str,
                         output_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Convert one job continuously into a Parquet folder partitioned by destination topic.

    Per-route counters of each micro-batch appear as observed metrics named "routes" in the
    query's progress reports. ``once`` processes everything available and stops (backfills and tests); otherwise the
    query keeps running.
    """
    tables = ConfigTables(spark, config_dir)
    jobs = [start_job(tables, job)]
    rows = published_stream(stream, jobs).drop("job", "timestamp")
    rows = first_arrivals(rows, PUBLISHED_ID)
    rows = observe_routes(rows, jobs, "routes")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dest_topic")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_hourly_route_counts(stream: DataFrame, spark: SparkSession, config_dir: str, output_path: str,
                              checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-hour published rows by job and destination, windowed on the source record's time.

    No watermark is set, so no record is ever dropped as late; the state is one counter per
    (job, destination, hour). Each micro-batch rewrites the complete, updated table.
    """
    jobs, _ = start_jobs(ConfigTables(spark, config_dir))
    rows = first_arrivals(published_stream(stream, jobs).select("job", *PUBLISHED_ID, "timestamp"), ["job", *PUBLISHED_ID])
    counts = rows.groupBy("job", "dest_topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    table = counts.select("job", "dest_topic", F.col("w.start").alias("window_start"), "n")

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        table.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
