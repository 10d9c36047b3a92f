"""Ready-to-run corpus jobs: each takes a session and a data folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlflux.llm import licenses, mixing, packing, quality, sharding, similar, suffixes, vectors, warc
from xmlflux.session import scratch_path

SHARDS = {f"shard-{i:03d}": 1.0 for i in range(64)}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like their language, with the measures behind each verdict."""
    return quality.judge_quality(documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags in each document, and how far they restrict reuse."""
    return licenses.scan_licenses(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, stable when shards are added or removed."""
    return sharding.assign_shards(documents(spark, data_dir).select("doc_id"), "doc_id", SHARDS)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's position in a training order that interleaves sources at their weights."""
    return mixing.mix_sources(documents(spark, data_dir)).select("doc_id", "source", "mix_position")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(documents(spark, data_dir))
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*columns)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the passages of 400 bytes and more that occur elsewhere."""
    return suffixes.remove_repeats(documents(spark, data_dir)).drop("kept_bytes")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of equal texts, its links to near copies and its group."""
    return similar.near_copies(documents(spark, data_dir)).drop("row")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to near copies and the group they form."""
    return vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: what each record holds or refers to."""
    path = warc.write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "warc"))
    return warc.read_warc(spark, path).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )
