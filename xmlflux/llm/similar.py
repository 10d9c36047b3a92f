"""Near copies among texts: a chosen-path join on sets of five-word shingles.

1. Texts with the same set of shingles form a class. From here on each class counts once.
2. A set's 64 minimum hashes stand for it: two sets agree in each with the probability of their
   Jaccard similarity. In every run, sets are split by the value of randomly chosen ones. Small
   buckets are compared by brute force; large ones are split again by further choices.
3. Sets that look alike are gathered in clusters, however they are linked. Within a cluster, all
   pairs are compared exactly, in blocks, and only counts and one link for each set are returned.

A pair of similarity 0.8 shares a bucket of one run with a probability of 0.8, and misses all 12
runs once in 10^8 times, or once in 10^3 if its buckets had to be split twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.llm.documents import keep, map_texts
from xmlflux.llm.graph import components, in_blocks, map_groups, stars

WORDS = 5
HASHES = 64
RUNS = 12
BUCKET = 1500  # sets compared by brute force
LEVELS = 4
ALIKE = 35  # of 64 equal hashes: a pair of similarity 0.8 has fewer once in 10^5 times
CLUSTER = 800  # sets in a block of exact comparisons

_U = np.uint64
_ODD = np.random.default_rng(3).integers(1, 2**63, HASHES, dtype=np.uint64) * _U(2) + _U(1)


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of the runs of five words; of all words if there are fewer; sorted.

    Spark gives all its Python workers one hash seed, so equal words hash alike in every task.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = min(WORDS, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ (out >> _U(31))) * _U(0x9E3779B97F4A7C15) + h[i : i + len(out)]
    out = (out ^ (out >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> _U(32)))


def signature(own: np.ndarray) -> np.ndarray:
    """64 minimum hashes of a set, 32 bits each."""
    least = np.full(HASHES, ~_U(0))
    for at in range(0, len(own), 4096):
        part = own[at : at + 4096]
        for i in range(HASHES):
            least[i] = min(least[i], (part * _ODD[i]).min())
    return (least >> _U(32)).astype(np.uint32)


def _marks(ids: list, texts: list[str], rows: list[int]) -> dict:
    out = {"doc_id": ids, "row": rows, "set": [], "size": [], "signature": []}
    for text in texts:
        own = shingles(text)
        name = int(((own ^ (own >> _U(29))) * _U(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64))
        out["set"].append((name ^ len(own)) - 2**63)
        out["size"].append(len(own))
        out["signature"].append(signature(own).tobytes() if len(own) else None)
    return out


def chosen(path: int) -> list[int]:
    """The hashes by which a bucket is split: one, and a second one in a quarter of cases."""
    rng = np.random.default_rng(path & (2**63 - 1))
    return rng.choice(HASHES, 2 if rng.random() < 0.25 else 1, replace=False).tolist()


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets below each path: a path is extended by a chosen hash and its value in the set."""
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, HASHES)
        paths, nodes = (np.array(batch.column(i), np.int64) for i in (0, 1))
        out_paths, out_nodes = [], []
        order = np.argsort(paths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(paths[order])) + 1):
            if not len(own):
                continue
            path = int(paths[own[0]])
            for i in chosen(path):
                x = signatures[own, i].astype(np.uint64) + _U((path * 2 + 1) & (2**64 - 1)) * _U(HASHES * 2 + 1) + _U(i << 40)
                x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
                out_paths.append((x ^ (x >> _U(32))).view(np.int64))
                out_nodes.append(nodes[own])
        if out_paths:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (out_paths, out_nodes)], ["path", "node"])


def _alike(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """One link for each set to a set that looks like it, directly or through others."""
    nodes = [row[0] for row in rows]
    values = np.frombuffer(b"".join(row[1] for row in rows), np.uint32).reshape(-1, HASHES)
    first = stars(len(rows), lambda i, rest: np.count_nonzero(values[rest] == values[i], axis=1) >= ALIKE)
    return ((nodes[i], nodes[j]) for i, j in enumerate(first.tolist()) if i != j)


def look_alikes(sets: DataFrame) -> DataFrame:
    """Links between sets (``node``, ``signature``) that look alike, enough to connect them."""
    paths = sets.withColumn("path", F.explode(F.array(*map(F.lit, range(RUNS)))))
    found = None
    for level in range(LEVELS):
        buckets = keep(paths.select(F.col("path").cast("long"), "node", "signature").mapInArrow(_extend, "path long, node long"), "paths")
        sizes = buckets.groupBy("path").agg(F.count("*").alias("count")).where("count > 1")
        full = keep(buckets.join(sizes, "path").join(sets, "node"), "buckets")
        large = full.where(F.col("count") > BUCKET)
        small = full if level == LEVELS - 1 else full.where(F.col("count") <= BUCKET)
        small = in_blocks(small, "node", "count", BUCKET).select("path", "low", "high", "node", "signature")
        links = map_groups(small, ["path", "low", "high"], _alike, "a long, b long")
        found = links if found is None else found.union(links)
        if large.isEmpty():
            break
        paths = large
    return found


def overlaps(own: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements of each of the first sets with each of the others."""
    total = np.zeros((len(own), len(others)), np.float32)
    sizes = [len(x) for x in (*own, *others)]
    values, token = np.unique(np.concatenate([*own, *others]), return_inverse=True)
    member = np.repeat(np.arange(len(sizes)), sizes)
    common = np.bincount(token, minlength=len(values)) > 1
    column = np.cumsum(common) - 1
    member, column = member[common[token]], column[token[common[token]]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    width = 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, (start, start + width))
        table = np.zeros((len(sizes), width), np.float32)
        table[member[low:high], column[low:high] - start] = 1
        total += table[: len(own)] @ table[len(own) :].T
    return total


def _linked(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Exact similarities within a block of a cluster, or between two: one row for each set."""
    _, low, high = key
    rows = list({row[1]: row for row in rows}.values())  # repeated rows of the table
    rows.sort(key=lambda row: row[0])
    nodes = [row[1] for row in rows]
    copies = np.array([row[2] for row in rows])
    sets = [np.frombuffer(row[3], np.uint64) for row in rows]
    sizes = np.array([len(x) for x in sets])
    n = len(rows)
    cut = n if low == high else sum(row[0] == low for row in rows)
    if n < 2 or cut == 0:
        return
    near = np.zeros((n, n), bool)
    ours, theirs = (slice(0, n), slice(0, n)) if low == high else (slice(0, cut), slice(cut, n))
    if sizes[theirs].size:
        both = overlaps(sets[ours], sets[theirs])
        near[ours, theirs] = 10 * both >= 8 * (sizes[ours, None] + sizes[theirs] - both)
    near |= near.T
    np.fill_diagonal(near, False)
    first = stars(n, lambda i, rest: near[i, rest])
    links = near @ copies
    yield from ((nodes[i], nodes[first[i]], int(links[i])) for i in np.flatnonzero(links).tolist())


def near_copies(docs: DataFrame) -> DataFrame:
    """Every row's class, links and group of near copies, from five-word shingles.

    Two texts are linked from a Jaccard similarity of 0.8. Columns: ``doc_id``; ``class_id``, the
    smallest doc_id whose text has the same shingles; ``n_links``, other rows linked with this
    one, copies included; ``group_id``, the smallest doc_id of all that links connect; ``kept``,
    true for one document of each group; ``row``, a hash of doc_id and text.

    A text of fewer than five words has one shingle of them all. Null and empty texts have none
    and are linked with nothing. A null doc_id counts as the largest. Rows repeated as a whole
    are copies with the same verdict. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    marks = keep(
        map_texts(rows, _marks, "doc_id long, row long, set long, size int, signature binary", "row"), "shingle-sets"
    )
    head = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    sets = keep(
        marks.where("size > 0").groupBy(F.col("set").alias("node")).agg(
            F.count("*").alias("copies"), head.alias("head"), F.first("signature").alias("signature")
        ),
        "sets",
    )
    clusters = keep(components(look_alikes(sets.select("node", "signature"))), "clusters")
    counts = clusters.groupBy("component").agg(F.count("*").alias("count"))
    members = clusters.join(counts, "component").join(sets.drop("signature"), "node").select(
        "component", "count", "node", "copies", F.col("head.row").alias("row")
    )

    def own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([shingles(t or "").tobytes() for t in batch.columns[-1].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], own], ["component", "count", "node", "copies", "own"])

    full = rows.select("row", "text").join(members, "row").select("component", "count", "node", "copies", "text")
    full = full.mapInArrow(own_sets, "component long, count long, node long, copies long, own binary")
    blocks = in_blocks(full, "node", "count", CLUSTER).select("component", "low", "high", "block", "node", "copies", "own")
    links = keep(
        map_groups(blocks, ["component", "low", "high"], _linked, "a long, b long, links long"), "links"
    )
    groups = components(links.select("a", "b"))
    total = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = keep(sets.drop("signature").join(groups, "node", "left").join(total, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    ), "set-groups")
    heads = known.groupBy("component").agg(F.min("head").alias("first"))
    known = known.join(heads, "component").select(F.col("node").alias("set"), "copies", "head", "first", "links")
    found = marks.select("doc_id", "row", "set", "size").join(known, "set", "left")
    some = F.col("size") > 0
    return found.select(
        "doc_id",
        F.when(some, F.col("head.doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(some, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(some, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("group_id"),
        (~some | (F.col("first.row") == F.col("row"))).alias("kept"),
        "row",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns; rows without text stay."""
    kept = near_copies(docs).where("kept").select(F.col("row").alias("_row")).distinct()
    rows = docs.select(F.struct("*").alias("all"), F.xxhash64("doc_id", "text").alias("_row")).join(kept, "_row", "left_semi")
    return rows.dropDuplicates(["_row"]).select("all.*")
