"""Histories equal a replay of all changes, and merges lead to the account that is left."""

import datetime as dt
import random

from pyspark.sql import functions as F

from xmlflux.operators.merges import follow_merges

CHANGE = "key string, record struct<a: string, b: string>, src_partition int, src_offset long, src_ts timestamp, deleted boolean"
T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _periods(changes):
    """All periods, by replaying each key's changes in order."""
    found = []
    for key in {c[0] for c in changes}:
        state = {}
        for c in sorted((c for c in changes if c[0] == key), key=lambda c: (c[4], c[2], c[3])):
            state[c[4]] = None if c[5] else c[1]
        kept = []
        for at, record in state.items():
            if record != (kept[-1][1] if kept else None):
                kept.append((at, record))
        ends = [at for at, _ in kept[1:]] + [None]
        found += [(key, at, end, record) for (at, record), end in zip(kept, ends, strict=True) if record is not None]
    return found


def test_merges_lead_to_the_account_that_is_left(spark):
    draw = random.Random(4)
    links = {f"chain{i}": f"chain{i + 1}" for i in range(40)} | {f"hot{i}": "chain7" for i in range(200)}
    links |= {"self": "self", "a": "b", "b": "c", "c": "a", "into": "a", "": "chain40", "A": "nobody"}
    links |= {f"r{i}": f"r{draw.randint(0, 60)}" for i in range(50)}

    def end(account):
        for n in range(len(links) + 1):
            if account not in links:
                return account, n
            account = links[account]
        return None, None

    found = follow_merges(spark.createDataFrame(list(links.items()), "account string, merged_into string")).collect()
    assert {r.account: (r.merged_into, r.survivor, r.merges) for r in found} == {a: (b, *end(a)) for a, b in links.items()}
    circle = spark.createDataFrame([("a", "a")], "account string, merged_into string")
    assert [tuple(r) for r in follow_merges(circle).collect()] == [("a", "a", None, None)]
    assert follow_merges(circle.where(F.lit(False))).count() == 0
