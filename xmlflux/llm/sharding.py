"""Consistent placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take
turns claiming their next free slot, heavier ones more often, until the table is full. A key's
hash picks a slot, so placing it is one look-up, and a change of shards moves few other keys.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so that every step visits all slots


def fill_table(shards: dict[str, float], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the shard that owns each slot; ``shards`` maps names to positive weights."""
    if not shards or min(shards.values()) <= 0 or len(shards) > size:
        raise ValueError("there must be from one shard to as many as slots, with positive weights")
    if any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be prime")
    names = sorted(shards)
    digests = [hashlib.blake2b(n.encode(), digest_size=16).digest() for n in names]
    at = [int.from_bytes(d[:8], "little") % size for d in digests]
    step = [int.from_bytes(d[8:], "little") % (size - 1) + 1 for d in digests]
    heaviest = max(shards.values())
    owner, credit, free = np.full(size, -1, np.int32), [0.0] * len(names), size
    while free:
        for i, name in enumerate(names):
            credit[i] += shards[name] / heaviest
            if credit[i] < 1 or not free:
                continue
            credit[i] -= 1
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
    return owner


def assign_shards(rows: DataFrame, key: str, shards: dict[str, float], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace any of these names.

    Equal keys share a shard; a null key has a slot like any other value. The table of ``size``
    rows is all that is broadcast.
    """
    names = sorted(shards)
    table = pa.table({
        "slot": pa.array(range(size), pa.int64()),
        "shard": pa.array([names[i] for i in fill_table(shards, size)]),
    })
    slots = rows.sparkSession.createDataFrame(table)
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size)))
    return keyed.join(F.broadcast(slots), "slot")
