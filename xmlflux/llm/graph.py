"""Connected components of a distributed graph, and work on sorted groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from xmlflux.llm.documents import keep


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: columns ``node``, ``component``.

    ``edges`` has the long columns ``a`` and ``b``. Large and small stars alternate: every node's
    larger neighbours, then its smaller ones, are tied to the smallest neighbour, until each
    component is one star. This takes about as many turns as the logarithm of the longest path.
    Every turn is written, so that a lost executor costs only its own tasks.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links, "edges"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # a larger neighbour's edge is the stored one: a > b
        large = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        links = keep(small.union(least.select("a", "m")).where("a <> b").distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def map_groups(rows: DataFrame, keys: list[str], fn: Callable[[tuple, list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``fn(key, rows)`` to the rows of each group; a task holds one group at a time."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []
        for key, group in groupby(flat, key=lambda row: row[:n]):
            out.extend(fn(key, [row[n:] for row in group]))
            if len(out) >= 10_000:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    ordered = rows.select(*keys, *(c for c in rows.columns if c not in keys))
    return ordered.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def in_blocks(rows: DataFrame, member: str, count: str, size: int) -> DataFrame:
    """Split groups of more than ``size`` rows so that any two rows of a group still meet once.

    Adds ``block`` and the pair ``low``, ``high`` of blocks a copy of the row is for: rows of one
    block meet where ``low = high``, and those of two blocks where these are the pair.
    """
    blocks = F.ceil(F.col(count) / size).cast("int")
    split = rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return split.withColumn("_other", other).withColumns({
        "low": F.least("block", "_other"), "high": F.greatest("block", "_other"),
    }).drop("_other")


def stars(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members, the first member it is linked to, directly or through others.

    ``near(i, others)`` says which of ``others`` are linked with ``i``.
    """
    first, rest = np.arange(n), np.arange(n)
    while len(rest) > 1:
        head, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            linked = near(waiting.pop(), rest)
            first[rest[linked]] = head
            waiting.extend(rest[linked])
            rest = rest[~linked]
    return first
