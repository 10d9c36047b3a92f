"""Dropping copies of records that a stream has published before.

What was published of a stretch of source offsets is kept as ranges. A stretch read without gaps takes
one range, so the state grows with gaps and not with records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from xmlflux.operators.scan import DEFAULT_BLOCK

STATE = "first array<long>, last array<long>"


def joined(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges with further offsets, where neighbours become one range."""
    first, last = np.append(first, offsets), np.append(last, offsets)
    order = np.argsort(first)
    first, last = first[order], last[order]
    begins = np.ones(len(first), bool)
    begins[1:] = first[1:] > last[:-1] + 1
    ends = np.append(begins[1:], True)[: len(first)]
    return first[begins], last[ends]


def first_arrivals(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Rows of a stream whose source record (src_topic, src_partition, src_offset) wasn't in an earlier batch.

    A record's rows always come in one batch. Of copies within it, one row for each ``identity`` stays.
    """
    columns = rows.columns

    def fresh(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        now: set[tuple] = set()
        for batch in batches:
            offsets = batch["src_offset"].to_numpy(np.int64)
            before = np.searchsorted(first, offsets, side="right") - 1
            held = (before >= 0) & (offsets <= np.append(last, -1)[before])
            new = []
            for known, row in zip(held, batch[identity].itertuples(index=False, name=None), strict=True):
                new.append(not known and row not in now)
                now.add(row)
            yield batch.loc[new, columns]
        own = identity.index("src_offset")
        offsets = np.unique(np.array([row[own] for row in now], np.int64))
        inside = np.searchsorted(first, offsets, side="right") - 1
        offsets = offsets[(inside < 0) | (offsets > np.append(last, -1)[inside])]
        first, last = joined(first, last, offsets)
        state.update((first.tolist(), last.tolist()))

    keys = [c for c in identity if c in ("job", "src_topic", "src_partition")]
    placed = rows.withColumn("stretch", F.floor(F.col("src_offset") / DEFAULT_BLOCK))
    return placed.groupBy(*keys, "stretch").applyInPandasWithState(fresh, rows.schema, STATE, "append", GroupStateTimeout.NoTimeout)
