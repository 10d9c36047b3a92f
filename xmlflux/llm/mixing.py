"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks. A source with weight w gets one slot in every 1/w: its block
j is released at slot j/w and due by (j+1)/w. Serving the earliest deadline first gives every source its
share at each moment to within one block. Weights are whole numbers of blocks in a cycle of about
``CYCLE`` slots. At its end every source has had exactly its share, so the same cycle repeats
however long the run, and what has to be scheduled doesn't grow with the documents. When a source
runs out, a new phase begins in which the rest share its slots by their own weights.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_left
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_SOURCE = "\0"  # stands for a null source inside the plan
CHUNK = 1024  # blocks of a source in one row of the plan
CYCLE = 1 << 18  # slots of a cycle; a source's share is rounded to one part in so many, and never to none


@dataclass
class Phase:
    """A part of the run in which the same sources are left, as a cycle that repeats."""

    start: int  # its first slot
    length: int  # slots of a cycle
    first: dict[str, int]  # the block each source begins with
    quota: dict[str, int]  # blocks of each source in a cycle
    slots: dict[str, array]  # their slots within the cycle, as far as the phase gets


def _cycle(quota: dict[str, int], left: dict[str, int]) -> dict[str, array]:
    """Each source's slots in one cycle, ended early when a source runs out: the earliest deadline is served first."""
    total, slots = sum(quota.values()), {s: array("q") for s in quota}
    waiting, ready = sorted((0, s) for s in quota), []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * total // quota[source]), source))
        deadline, source = heapq.heappop(ready)
        assert deadline > slot, "a block missed its deadline"
        slots[source].append(slot)
        served = len(slots[source])
        if served == left[source]:
            break
        heapq.heappush(waiting, (served * total // quota[source], source))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[Phase]:
    """The phases of a run over so many blocks of each source."""
    left, start, phases = {s: n for s, n in blocks.items() if n}, 0, []
    while left:
        total = sum(weights[s] for s in left)
        quota = {s: max(1, round(weights[s] / total * CYCLE)) for s in left}
        slots, length = _cycle(quota, left), sum(quota.values())
        phases.append(Phase(start, length, {s: blocks[s] - n for s, n in left.items()}, quota, slots))
        # the slot of each source's last block; a cycle that ended early has that of the first to run out
        last = {s: divmod(n - 1, quota[s]) for s, n in left.items()}
        end = 1 + min(cycles * length + slots[s][i] for s, (cycles, i) in last.items() if i < len(slots[s]))
        cycles, rest = divmod(end, length)
        left = {s: n - cycles * quota[s] - bisect_left(slots[s], rest) for s, n in left.items()}
        left, start = {s: n for s, n in left.items() if n}, start + end
    return phases


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, block_rows: int = 32, bucket_rows: int = 20_000
) -> DataFrame:
    """All rows with ``mix_position``, by which sources interleave at their target weights.

    ``weights`` gives a positive weight per source; without it, and for sources it lacks, the weight is the
    source's number of rows to the power 0.7, which lifts small sources. Rows keep all columns,
    none is dropped or repeated, and positions have no ties within the result but gaps where a
    source's last block isn't full. A null source is a source of its own. Within a source, rows
    come in the order of their hashes, so copies lie together and hot sources spread over many
    buckets.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE))
    names = {f"column{i}": c for i, c in enumerate(docs.columns) if c != "mix_position"}  # no name of the table's can clash
    keyed = docs.select(
        *(docs[c].alias(n) for n, c in names.items()), "doc_id", source.alias("_source"), F.xxhash64("doc_id", "text").alias("_hash"))
    sizes = {r["_source"]: r["count"] for r in keyed.groupBy("_source").count().collect()}
    if not sizes:
        return docs.drop("mix_position").withColumn("mix_position", F.lit(0).cast("long"))
    given = {NO_SOURCE if s is None else s: w for s, w in (weights or {}).items()}
    share = {s: given.get(s, n**0.7) for s, n in sizes.items()}
    phases = schedule({s: -(-n // block_rows) for s, n in sizes.items()}, share)

    n_buckets = max(1, sum(sizes.values()) // bucket_rows)
    # the high bits order the buckets, so that they follow each other within a source
    bucket = F.floor((F.shiftrightunsigned("_hash", 33) * F.lit(n_buckets)) / F.lit(1 << 31)).cast("long")
    keyed = keyed.withColumn("_bucket", bucket)
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("_source", "_bucket").count().select(
        "_source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("_source", "_bucket").orderBy("_hash", "doc_id")
    ranked = keyed.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["_source", "_bucket"])
    ranked = ranked.withColumn("_row", F.col("_row") + F.col("_before"))
    begun = {s: [(p.first[s], i, p.start, p.length, p.quota[s]) for i, p in enumerate(phases) if s in p.first] for s in sizes}
    spans = spark.createDataFrame(
        list(begun.items()), "_source string, _phases array<struct<first: long, phase: long, start: long, length: long, quota: long>>")
    chunks = [(s, number, i // CHUNK, own[i : i + CHUNK].tolist()) for number, p in enumerate(phases)
              for s, own in p.slots.items() for i in range(0, len(own), CHUNK)]
    table = pa.table(
        [list(column) for column in zip(*chunks, strict=True)],
        pa.schema([("_source", pa.string()), ("_number", pa.int64()), ("_chunk", pa.int64()), ("_slots", pa.list_(pa.int64()))]),
    )
    # eight bytes for each slot of a cycle, one cycle for each source at most
    plan = F.broadcast(spark.createDataFrame(table))
    block = F.floor(F.col("_row") / block_rows)
    phase = F.element_at(F.filter("_phases", lambda p: p["first"] <= block), -1)
    placed = ranked.join(F.broadcast(spans), "_source").withColumn("_phase", phase).drop("_phases")
    since = block - F.col("_phase.first")
    within_cycle = since % F.col("_phase.quota")
    placed = placed.withColumns({"_number": F.col("_phase.phase"), "_chunk": F.floor(within_cycle / CHUNK)})
    placed = placed.join(plan, ["_source", "_number", "_chunk"])
    cycles = F.floor(since / F.col("_phase.quota"))
    slot = F.col("_phase.start") + cycles * F.col("_phase.length") + F.element_at("_slots", (within_cycle % CHUNK).cast("int") + 1)
    position = (slot * block_rows + F.col("_row") % block_rows).cast("long").alias("mix_position")
    return placed.select(*(F.col(n).alias(c) for n, c in names.items()), position)
