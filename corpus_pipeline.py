"""Prepare a text corpus for training, from raw documents to packed token sequences.

Each stage reads what the one before has written, so that a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xmlflux.llm.documents import keep
from xmlflux.llm.mixing import mix_sources
from xmlflux.llm.packing import pack_documents
from xmlflux.llm.quality import drop_poor
from xmlflux.llm.similar import drop_near_copies
from xmlflux.llm.suffixes import drop_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like their language."""
    return drop_poor(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with others."""
    return drop_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their places in an order that interleaves sources at target weights."""
    return mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, as token ids, and their places in training sequences, which follow the mix."""
    return pack_documents(docs, order="mix_position", at_once=1_000_000)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
