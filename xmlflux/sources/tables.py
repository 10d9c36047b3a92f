"""Access to the broker dump and the job configuration tables stored as Parquet.

A data folder holds one Parquet dataset per table: ``xml_messages`` (records as a broker source
delivers them), ``committed_offsets``, ``job_properties``, ``schema_files`` and
``schema_registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a broker record, as a Kafka source delivers them.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
MESSAGE_COLUMNS = [
    "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xml_messages")


class ConfigTables:
    """The three start-up tables of the conversion jobs, read from one data folder.

    ``more_files`` (path, kind, content) come before schema files of the same path, to try out
    changed schemas and stylesheets.
    """

    def __init__(self, spark: SparkSession, data_dir: str, more_files: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.more_files = more_files

    @property
    def job_properties(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "job_properties")

    @property
    def schema_files(self) -> DataFrame:
        files = read_table(self.spark, self.data_dir, "schema_files")
        if self.more_files is None:
            return files
        kept = files.join(self.more_files, "path", "left_anti").select("path", "kind", "content")
        return kept.unionByName(self.more_files.select("path", "kind", "content"))

    @property
    def schema_registry(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "schema_registry")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Records of the given topics straight from a broker, as a stream with the dump's columns.

    Needs Spark's Kafka connector on the class path. Offsets are tracked in the streaming
    query's checkpoint; ``options`` pass through (for example ``startingOffsets``).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)
