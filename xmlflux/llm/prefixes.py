"""The tree of beginnings that conversations share.

Sorted conversations that share a beginning are neighbours. So the tree follows from how many turns
each has in common with the next: joining neighbours, those with most turns in common first, every
join makes a node where conversations part. This is done for one stretch of the sorted order at a
time. Only nodes on a stretch's first and last conversation can reach into other stretches; their
sums are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from xmlflux.llm.documents import keep

WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256().hexdigest()
PATHS = pa.schema([
    ("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int64())), ("n_convs", pa.int64()), ("conv_id", pa.int64()),
    ("ends_sha256", pa.string()),
])
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *SUMS)), ("ends_sha256", pa.string()),
    ("node", pa.binary()), ("parent", pa.binary()), ("stretch", pa.string()),
])


def _batches(rows: Iterator, schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        columns = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all conversations with the same turns, which come sorted by these and by id."""

    def equal() -> Iterator[tuple]:
        current = None
        for path, words, conv in _rows(batches):
            if current is None or path != current[0]:
                if current:
                    yield *current, digest.hexdigest()
                current, digest = [path, words, 0, conv], hashlib.sha256()
            digest.update(f"{',' if current[2] else ''}{conv}".encode())
            current[2] += 1
        if current:
            yield *current, digest.hexdigest()

    return _batches(equal(), PATHS, 1000)


def _common(a: list[bytes] | None, b: list[bytes] | None) -> int:
    """How many turns two conversations begin with alike; -1 where there is none to compare."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _names(path: list[bytes], depth: int) -> list[bytes]:
    """A name for each of the first nodes on a conversation, the same wherever they are met."""
    digest, names = hashlib.sha256(), []
    for turn in [b"", *path[: max(depth, 0)]]:
        digest.update(turn)
        names.append(digest.digest())
    return names


def _tree(paths: list[tuple], left: list[bytes] | None, right: list[bytes] | None, stretch: str) -> Iterator[list]:
    """The nodes above a stretch of sorted conversations; ``left`` and ``right`` are those beside it.

    Nodes that reach into other stretches have a name in ``node``, and this stretch's part of the sums.
    """
    n = len(paths)
    common = [_common(a, b) for a, b in zip([left, *(p[0] for p in paths)], [*(p[0] for p in paths), right], strict=True)]
    from_left, from_right = _names(paths[0][0], common[0]), _names(paths[-1][0], common[n])
    words = [[0, *accumulate(p[1])] for p in paths]
    group = list(range(n))  # each conversation's way to the first of its group
    last, top = list(range(n)), [len(p[0]) for p in paths]
    convs, least = [p[2] for p in paths], [p[3] for p in paths]
    total = [p[2] * w[-1] for p, w in zip(paths, words, strict=True)]  # words of all members
    own = [w[-1] - w[max(c, 0)] for w, c in zip(words, common, strict=False)]  # words of nodes met here first
    leaves = [int(common[i + 1] < len(p[0])) for i, p in enumerate(paths)]
    joins, waiting = [0] * n, [[] for _ in paths]  # at the top node: joins made, and nodes below without a parent yet

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def name(i: int, depth: int) -> bytes | None:
        if i == 0 and depth <= common[0]:
            return from_left[depth]
        return from_right[depth] if last[i] == n - 1 and depth <= common[n] else None

    def finish(i: int, down_to: int) -> Iterator[list]:
        """The nodes of a group from its top to just below where it joins the next one."""
        length = len(paths[i][0])
        for depth in range(top[i], down_to, -1):
            above = words[i][max(depth - 1, 0)]
            met_before = words[i][max(common[i], 0)]
            node = [
                least[i], depth, None, convs[i], int(length > depth and common[i] <= depth) + joins[i], leaves[i],
                total[i] - convs[i] * above - own[i] + max(above - met_before, 0),
                paths[i][4] if length == depth else None, name(i, depth), None, stretch,
            ]
            for below in waiting[i]:
                below[2], below[9] = least[i], node[8]
                yield below
            waiting[i], joins[i] = [node], 0
        top[i] = down_to

    for k in sorted(range(1, n), key=lambda k: -common[k]):
        a, b = find(k - 1), find(k)
        for i in (a, b):
            yield from finish(i, common[k])
        group[b], last[a] = a, last[b]
        joins[a] += joins[b] + 1
        least[a] = min(least[a], least[b])
        for sums in (convs, total, own, leaves):
            sums[a] += sums[b]
        if len(waiting[a]) < len(waiting[b]):
            waiting[a], waiting[b] = waiting[b], waiting[a]
        waiting[a] += waiting[b]
        waiting[b] = []
    yield from finish(0, -1)
    yield from waiting[0]


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The nodes of whole partitions, which come sorted, each between the conversations beside it."""

    def nodes() -> Iterator[list]:
        held, turns, left, current, number = [], 0, None, None, 0
        for part, kind, *path in _rows(batches):
            if held and (kind or turns >= size):
                yield from _tree(held, left, path[0] if part == current else None, f"{part}-{number}")
                held, turns, left, number = [], 0, held[-1][0], number + 1
            if part != current:
                current, left, number = part, None, 0
            if kind < 0:
                left = path[0]
            elif kind == 0:
                held.append(path)
                turns += len(path[0]) + 1
        if held:
            yield from _tree(held, left, None, f"{current}-{number}")

    return _batches(nodes(), NODES, 10_000)


def prefix_tree(rows: DataFrame, conversations: DataFrame | None = None, *, stretch_turns: int = 100_000) -> DataFrame:
    """Every beginning that conversations have, as the nodes of a tree.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or
    text is empty. Turns are taken in order, null first, and those with equal numbers in an order that
    depends on their contents alone. ``conversations`` (conv_id) may name conversations without turns,
    which belong to the root. Rows with a null conv_id are left out; without conversations there are no nodes.

    A node stands for the conversations that begin with the same ``depth`` turns. It has ``conv_id``, the
    smallest of them; ``parent_conv_id``, that of the node one turn shorter; ``n_convs``; ``n_children``;
    ``n_leaves``, nodes without children below it or itself; ``saved_tokens``, words that need not be read again
    if each node below it, itself included, is read once; and ``ends_sha256`` over the ids, in order, of
    conversations that end there.

    A task looks at ``stretch_turns`` turns at a time. A conversation's turns are held together, 24 bytes each.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"),
        F.substring(F.unhex(F.sha2(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8"), 256)), 1, 16).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    chats = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    chats = chats.select(F.col("turns.said").alias("path"), F.col("turns.words").alias("words"), "conv_id")
    paths = keep(chats.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_members, from_arrow_schema(PATHS)), "chat-paths")

    ordered = paths.repartitionByRange("path").select(F.spark_partition_id().alias("part"), F.lit(0).alias("kind"), "*")
    ordered = keep(ordered, "chats-in-order")
    # what lies beside each partition: one row for each
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    side = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(side).alias("before"), F.lead("first").over(side).alias("after"))
    beside = ends.select("part", F.inline(F.array(
        F.struct(F.lit(-1).alias("kind"), F.col("before").alias("path")), F.struct(F.lit(1).alias("kind"), F.col("after").alias("path")),
    ))).where("path is not null")
    sorted_parts = ordered.unionByName(beside, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "kind", "path")
    nodes = keep(sorted_parts.mapInArrow(partial(_stretches, size=stretch_turns), from_arrow_schema(NODES)), "chat-nodes")

    shared = nodes.where("node is not null")
    merged = keep(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *(F.sum(c).alias(c) for c in SUMS), F.max("ends_sha256").alias("ends_sha256"),
    ), "shared-nodes")
    smallest = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = merged.join(smallest, "parent", "left")
    # by stretch as well, as very many conversations may part at one node
    here = shared.select("stretch", F.col("node").alias("parent")).join(smallest.withColumnRenamed("parent_conv_id", "known"), "parent")
    lower = nodes.where("node is null").join(here, ["stretch", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("known", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    return upper.select(*columns, "ends_sha256").union(lower.select(*columns, "ends_sha256")).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
