"""Packing token sequences into fixed windows by best-fit decreasing.

Overlong documents are first cut into full windows. The pieces left are placed from the longest
to the shortest, each into the open window with the least room that still holds it, which a
segment tree over the remaining capacities finds in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from xmlflux.llm.tokens import read_tokenizer, tokenizer

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
FULL = 0.999  # a window this full is closed; the pieces of others may be placed again with later ones


class RoomTree:
    """Which remaining capacities have open windows: a segment tree with a bit for each range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``least``, as (room, window)."""
        node = least + self.leaves
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = False
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = False
        return room, window


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``, each summing up to ``capacity`` at most."""
    windows: list[list[int]] = []
    rooms = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[i])
        if found is None:
            found = capacity, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(i)
        if room > lengths[i]:
            rooms.add(room - lengths[i], window)
    return windows


def pack_documents(
    docs: DataFrame,
    *,
    spec: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    order: str | None = None,
    at_once: int = 8_000_000,
) -> DataFrame:
    """The pieces of all documents and their places in sequences of up to ``capacity`` tokens.

    A document's ids, then ``end_id``, are cut into pieces; ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers. Each Spark partition packs its own documents, about
    ``at_once`` tokens at a time, so nothing is shuffled and memory is bounded; windows that
    aren't nearly full are packed again with the tokens that follow. A null or empty text is one
    piece with the end alone; repeated rows are packed as often as they occur.

    With ``order``, a column of distinct numbers from 0 to 2**39, stretches of about ``at_once`` tokens in
    that order are packed together, and ``sequence_id`` follows the place of each sequence's longest
    piece. Sequences read by their ids then keep the order of the documents but for such a stretch.
    """
    spec = spec or read_tokenizer()
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        n_waiting = 0

        def placed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting, n_waiting
            rows, again = [], []
            for window in best_fit([x[2] for x in waiting], capacity):
                pieces = [waiting[i] for i in window]
                if not last and sum(x[2] for x in pieces) < FULL * capacity:
                    again += pieces
                    continue
                # the longest piece is placed first, and lies in no other sequence
                number = sequence if order is None else (pieces[0][5] << 24) + pieces[0][1] // capacity
                offset = 0
                for doc_id, start, length, total, ids, _ in pieces:
                    rows.append((doc_id, start, length, total, number, offset, ids))
                    offset += length
                sequence += 1
            waiting, n_waiting = again, sum(x[2] for x in again)
            for at in range(0, len(rows), 10_000):
                part = list(zip(*rows[at : at + 10_000], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(part, arrow, strict=True)], schema=arrow
                )

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            places = batch.column(2).to_pylist() if order else [None] * len(texts)
            for doc_id, place, own in zip(batch.column(0).to_pylist(), places, tokenizer(spec).encode(texts), strict=True):
                ids = np.append(own, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    waiting.append((doc_id, start, len(piece), len(ids), piece.tobytes(), place))
                n_waiting += len(ids)
                if n_waiting >= at_once:
                    yield from placed(last=False)
                    if n_waiting > at_once // 2:  # only if pieces don't fit together
                        yield from placed(last=True)
        yield from placed(last=True)

    docs = docs.orderBy(order).select("doc_id", "text", order) if order else docs.select("doc_id", "text")
    return docs.mapInArrow(run, SCHEMA)
