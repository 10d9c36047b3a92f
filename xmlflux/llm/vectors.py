"""Near copies among embeddings, found with product quantisation.

A coarse codebook deals the vectors into inverted lists, and a residual's eight parts are each
coded by the nearest of 256 patterns. A vector is compared with the codes in the lists nearest to it,
by looking up and adding eight distances; the few codes near enough are compared exactly. Both
codebooks are fitted on a bounded sample, which also shows how far beyond the nearest list near copies
are found; every vector is indexed. Vectors of each length have an index of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from xmlflux.llm.documents import keep
from xmlflux.llm.graph import components, map_groups, stars

PARTS = 8
LINKS = "a long, b long, links long"
BLOCK = 1500  # vectors of a list, or vectors compared with it, in one task


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre nearest to each point."""
    half = 0.5 * np.sum(centres**2, axis=1)
    return np.concatenate([np.argmax(p @ centres.T - half, axis=1) for p in np.array_split(points, len(points) // 4096 + 1)])


def fit(points: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """Centres of up to ``k`` clusters (k-means)."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(5).permutation(len(centres))[:k]]
    for _ in range(turns):
        own = nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres).astype(np.float32)
    return centres


class Index:
    """Codebooks, and what they say about unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        self.reach = reach
        self.centres = fit(sample, lists)
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.columns = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        self.books = [fit(rest[:, c], 256) for c in self.columns]
        self.margin = self.measured_margin(sample)

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far these lie from what their codes stand for."""
        own = np.stack([nearest(rest[:, c], book) for c, book in zip(self.columns, self.books, strict=True)], axis=1)
        coded = np.concatenate([book[own[:, i]] for i, book in enumerate(self.books)], axis=1)
        return own.astype(np.uint8), np.linalg.norm(rest - coded, axis=1).astype(np.float32)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """How far each point lies from each centre."""
        apart = np.sum(points**2, 1)[:, None] + np.sum(self.centres**2, 1) - 2 * points @ self.centres.T
        return np.sqrt(np.maximum(apart, 0))

    def measured_margin(self, sample: np.ndarray) -> float:
        """How much farther than its own list's centre a point may find that of a near copy's list.

        Measured on all near copies in the sample. As there may be few, each point also gets a copy made
        as different as near copies can be, in the direction of another point, and 97 % of these count.
        """
        lists = nearest(sample, self.centres)
        margin, alike = 0.0, 1 - self.reach**2 / 2
        for at in range(0, len(sample), 1000):
            some = sample[at : at + 1000]
            farther = self.distances(some)
            farther -= farther.min(axis=1, keepdims=True)
            margin = max(margin, np.max(farther[:, lists], where=some @ sample.T >= alike - 1e-6, initial=0))
        own = sample[:4096]
        ways = np.roll(own, 1, axis=0)
        ways = ways - np.sum(own * ways, axis=1, keepdims=True) * own
        ways /= np.linalg.norm(ways, axis=1, keepdims=True) + 1e-9
        copies = (alike * own + (1 - alike**2) ** 0.5 * ways).astype(np.float32)
        farther = self.distances(own)
        made = farther[np.arange(len(own)), nearest(copies, self.centres)] - farther.min(axis=1)
        return max(margin, float(np.quantile(made, 0.97)))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Which lists to look for near copies of each point in, as a table of truth values."""
        apart = self.distances(points)
        return apart <= apart.min(axis=1, keepdims=True) + self.margin + 1e-5

    def candidates(self, rest: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which codes may stand for a near copy of each residual: a distance table is looked up."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for i, (c, book) in enumerate(zip(self.columns, self.books, strict=True)):
            own = rest[:, c]
            table = np.sum(own**2, 1)[:, None] + np.sum(book**2, 1) - 2 * own @ book.T
            total += table[:, codes[:, i]]
        return total <= (self.reach + errors + 1e-3) ** 2


def _unit(data: list[bytes], kind: str) -> np.ndarray:
    """Unit vectors in double precision; scaled first, so that no square overflows."""
    points = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype(np.float64)
    points = points / np.max(np.abs(points), axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _links(points: DataFrame, n_points: int, kind: str, similarity: float, list_size: int, most_lists: int, sample: int) -> DataFrame:
    """(a, b, links) among distinct vectors of one length: ties between nodes, and each node's number of links."""
    spark = points.sparkSession
    drawn = points.select("vector", "node").orderBy("node").limit(sample).collect()
    reach = (2 - 2 * similarity) ** 0.5
    index = spark.sparkContext.broadcast(
        Index(_unit([bytes(r.vector) for r in drawn], kind).astype(np.float32), min(most_lists, -(-n_points // list_size)), reach)
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once as a member of its list, and once for each list to compare it with."""
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _unit(batch.column(0).to_pylist(), kind).astype(np.float32)
            probe, which = np.nonzero(index.value.probes(near))
            at = np.concatenate([np.arange(len(near)), probe])
            lists = np.concatenate([nearest(near, index.value.centres), which])
            members = np.arange(len(at)) < len(near)
            taken = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int32()), pa.array(members), *taken.columns], ["list", "member", "vector", "node", "copies"]
            )

    dealt = keep(
        points.select("vector", "node", "copies").mapInArrow(deal, "list int, member boolean, vector binary, node long, copies long"),
        "lists",
    )
    sizes = dealt.groupBy("list").agg(F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("probes"))
    # a block of members meets each block of probes once
    blocks = {c: F.ceil(F.col(c) / BLOCK).cast("int") for c in ("members", "probes")}
    own = F.when(F.col("member"), blocks["members"]).otherwise(blocks["probes"])
    other = F.when(F.col("member"), blocks["probes"]).otherwise(blocks["members"])
    dealt = dealt.join(sizes, "list").withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), other - 1))
    ).select(
        "list", F.when(F.col("member"), F.col("own")).otherwise(F.col("other")).alias("low"),
        F.when(F.col("member"), F.col("other")).otherwise(F.col("own")).alias("high"), "member", "vector", "node", "copies",
    )

    def compare(key: tuple, group: list[tuple]) -> Iterator[tuple]:
        members, probes = ([x for x in group if x[0] is side] for side in (True, False))
        if not members or not probes:
            return
        book, points, others = index.value, _unit([x[1] for x in members], kind), _unit([x[1] for x in probes], kind)
        centre = book.centres[key[0]]
        codes, errors = book.codes(points.astype(np.float32) - centre)
        nodes, own = np.array([x[2] for x in members]), np.array([x[2] for x in probes])
        copies = np.array([x[3] for x in members])
        links, pairs = np.zeros(len(own), np.int64), []
        for at in range(0, len(own), 64):
            rest = others[at : at + 64].astype(np.float32) - centre
            probe, member = np.nonzero(book.candidates(rest, codes, errors))
            probe += at
            exact = np.concatenate([
                np.einsum("ij,ij->i", others[probe[i : i + 20_000]], points[member[i : i + 20_000]])
                for i in range(0, len(probe) + 1, 20_000)
            ])
            linked = (exact >= similarity) & (own[probe] != nodes[member])
            np.add.at(links, probe[linked], copies[member[linked]])
            pairs.append((probe[linked], member[linked]))
        if not links.any():
            return
        probe, member = (np.concatenate(x) for x in zip(*pairs, strict=True))
        both, place = np.unique(np.concatenate([own[probe], nodes[member]]), return_inverse=True)
        near = np.zeros((len(both), len(both)), bool)
        near[place[: len(probe)], place[len(probe) :]] = True
        near |= near.T
        first = stars(len(both), lambda i, rest: near[i, rest])
        yield from ((int(a), int(both[f]), 0) for a, f in zip(both, first, strict=True) if both[f] != a)
        yield from ((int(own[i]), int(own[i]), int(links[i])) for i in np.flatnonzero(links))

    return keep(map_groups(dealt, ["list", "low", "high"], compare, LINKS), "vector-links")


def near_vectors(
    rows: DataFrame, *, similarity: float = 0.95, list_size: int = 400, most_lists: int = 4096, sample: int = 16_384
) -> DataFrame:
    """Links between vectors with a cosine of at least ``similarity``, and the groups they form.

    ``rows`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Returns for each row ``vec_id``; ``n_links``, other rows linked directly; ``component_id``, the
    smallest vec_id reachable by links; and ``kept``, whether that is its own.

    Only vectors of equal length are linked. Those that are null, zero, or hold a null or non-finite
    number link with nothing. Equal vectors count once in comparisons, whatever their number. The
    codebooks are fitted on up to ``sample`` vectors, and the number of lists grows with the rows.
    """
    spark = rows.sparkSession
    single = rows.schema["embedding"].dataType == ArrayType(FloatType())
    kind = "float32" if single else "float64"
    numbers = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.when(fine & F.exists(numbers, lambda x: x != 0), numbers).alias("numbers"))

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [x and np.array(x, kind).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["vec_id", "vector"])

    known = keep(rows.mapInArrow(as_bytes, "vec_id long, vector binary").withColumn("node", F.xxhash64("vector")), "vectors")
    some = known.where("vector is not null")
    points = keep(some.groupBy("vector", "node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least")), "points")
    size = F.octet_length("vector")
    lengths = points.groupBy(size.alias("size")).count().where("count > 1").collect()
    links = spark.createDataFrame([], LINKS)
    for r in lengths:  # as many as there are kinds of embeddings in the table
        links = links.union(_links(points.where(size == r["size"]), r["count"], kind, similarity, list_size, most_lists, sample))
    total = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = points.drop("vector").join(components(links.select("a", "b")), "node", "left").join(total, "node", "left")
    groups = keep(groups.withColumn("component", F.coalesce("component", "node")), "vector-groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = known.drop("vector").join(groups.join(least, "component"), "node", "left")
    group = F.when(F.col("copies").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        group.alias("component_id"), F.coalesce(F.col("vec_id") == group, group.isNull()).alias("kept"),
    )
