"""Sets of broker offsets kept as ranges.

What was read of a partition is nearly always one stretch of offsets without gaps. Kept as ranges
(topic, partition, first, last), it takes one row for each gap, however many records there are.
Ranges of a partition never touch or overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.operators.scan import running_max

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long"


def outside(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """The (topic, partition, offset) rows that no range holds, each once."""
    records = offsets.select(*PARTITION, "offset").distinct()
    # a range comes before the record at its first offset; the latest range to begin may hold a record
    marks = ranges.select(*PARTITION, (F.col("first") * 2).alias("at"), F.col("last"), F.lit(None).cast("long").alias("offset"))
    marks = marks.union(records.select(*PARTITION, F.col("offset") * 2 + 1, F.lit(None).cast("long"), "offset"))
    held = running_max(marks, PARTITION, "at", F.col("last"), "until", inclusive=True)
    return held.where("offset is not null and (until is null or until < offset)").select(*PARTITION, "offset")


def extended(ranges: DataFrame, offsets: DataFrame) -> DataFrame:
    """The ranges with further (topic, partition, offset) rows, none of which they hold yet."""
    spans = ranges.select(*PARTITION, "first", "last").union(offsets.select(*PARTITION, "offset", "offset"))
    placed = running_max(spans, PARTITION, "first", F.col("last"), "before", inclusive=False)
    begins = F.when(F.col("before").isNull() | (F.col("before") < F.col("first") - 1), F.col("first"))
    joined = running_max(placed, PARTITION, "first", begins, "begun", inclusive=True)
    return joined.groupBy(*PARTITION, "begun").agg(F.max("last").alias("last")).select(*PARTITION, F.col("begun").alias("first"), "last")
