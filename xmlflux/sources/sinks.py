"""Where converted records go: topic folders, Avro container files and keyed tables.

Without a broker connection, a topic is a folder of Parquet files partitioned by ``topic``
and ``run``, with the broker record's columns (key, value, headers). A topic holds the records of
all runs. A run overwrites only its own partitions (dynamic partition overwrite), so a retry
replaces what it wrote before instead of adding a second copy. With a broker connector on the class path,
``write_kafka`` publishes the same rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
TOPIC_ROW = ["topic", "key", "value", "headers"]
TOPIC_SCHEMA = "key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, topic STRING, run STRING"


def write_topics(rows: DataFrame, root: str, run: str = "0") -> str:
    """Add the (topic, key, value, headers) rows of a run to the topics under ``root``."""
    (
        rows.select(*TOPIC_ROW, F.lit(run).alias("run"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "run")
        .parquet(root)
    )
    return root


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The rows a topic holds from all runs, with the topic as a column; none if nothing was published."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(root).where(F.col("topic") == topic).select(*TOPIC_ROW)


def write_kafka(rows: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value, headers) rows to a broker; needs Spark's Kafka connector."""
    rows.select(*TOPIC_ROW).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def write_avro_files(records: DataFrame, path: str, schema_text: str) -> str:
    """Write records as Avro object container files whose writer schema is ``schema_text``.

    Columns are matched to the schema's fields by name and written in schema order.
    """
    fields = [f["name"] for f in json.loads(schema_text)["fields"]]
    records.select(*fields).write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", schema_text).save(path)
    return path


def read_avro_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
