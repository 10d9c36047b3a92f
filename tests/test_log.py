"""Broker-log analyses against brute-force answers on small hand-built logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixtures import T0
from xmlflux.operators.scan import running_max, top_k
from xmlflux.plans import log
from xmlflux.sources.tables import MESSAGE_SCHEMA


def _log(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _rec(topic, part, off, key, value, minutes):
    enc = (lambda s: None if s is None else s.encode())
    return (enc(key), enc(value), topic, part, off, T0 + dt.timedelta(minutes=minutes), 0, None)


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_running_max_matches_brute_force(spark, block):
    rng = random.Random(block)
    rows = [("t", p, o, rng.choice([None, rng.randint(0, 100)])) for p in range(3) for o in rng.sample(range(40), 25)]
    df = spark.createDataFrame(rows, "g string, p int, o long, v long")
    for inclusive in (False, True):
        got = {(r.p, r.o): r.m for r in running_max(df, ["g", "p"], "o", F.col("v"), "m", inclusive, block).collect()}
        for g, p, o, _ in rows:
            prior = [v for (_, p2, o2, v) in rows if p2 == p and (o2 <= o if inclusive else o2 < o) and v is not None]
            assert got[(p, o)] == (max(prior) if prior else None)


def test_top_k_is_exact_with_few_buckets(spark):
    rng = random.Random(7)
    rows = [(t, f"k{i}", rng.randint(1, 9)) for t in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(rows, "t string, k string, n long")
    got = top_k(df, ["t"], 5, [F.col("n").desc(), F.col("k").asc()], spread_col="k", buckets=4).collect()
    for t in ("a", "b"):
        want = sorted([r for r in rows if r[0] == t], key=lambda r: (-r[2], r[1]))[:5]
        mine = sorted([r for r in got if r.t == t], key=lambda r: r["rank"])
        assert [(r.k, r.n) for r in mine] == [(k, n) for _, k, n in want]


def test_late_records(spark):
    rows = [_rec("t", 0, 0, "a", "x", 0), _rec("t", 0, 1, "a", "x", 120), _rec("t", 0, 2, "a", "x", 59),
            _rec("t", 0, 3, "a", "x", 30), _rec("t", 0, 3, "a", "x", 30), _rec("t", 1, 0, "a", "x", -500)]
    got = sorted((r.offset, r.lateness_us) for r in log.late_records(_log(spark, rows)).collect())
    assert got == [(2, 61 * 60 * 10 ** 6), (3, 90 * 60 * 10 ** 6)]


def test_producer_resends(spark):
    rows = [_rec("t", 0, o, k, v, o) for o, k, v in [
        (1, "a", "x"), (2, "a", "x"), (3, "a", "x"), (4, "b", "x"), (5, None, "y"), (6, None, "y"),
        (7, "c", None), (8, "c", None), (10, "d", "z"), (11, "d", "z"), (13, "d", "z")]]
    rows.append(rows[1])  # a verbatim copy does not lengthen the run
    got = sorted((r.first_offset, r.copies) for r in log.producer_resends(_log(spark, rows)).collect())
    assert got == [(1, 3), (5, 2), (10, 2)]


def test_compact_topic(spark):
    rows = [_rec("acc", 0, 1, "k1", "a", 0), _rec("acc", 0, 2, "k1", "b", 1), _rec("acc", 0, 3, "k2", "c", 2),
            _rec("acc", 0, 4, "k2", None, 3), _rec("acc", 1, 1, "k2", "d", 0), _rec("acc", 0, 5, None, "e", 0),
            _rec("other", 0, 9, "k1", "f", 0)]
    got = sorted((r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in
                 log.compact_topic(_log(spark, rows), "acc").collect())
    assert got == [(0, b"k1", 2, b"b"), (1, b"k2", 1, b"d")]


def test_hot_keys_with_a_dominant_key(spark):
    rows = [_rec("t", 0, i, "HOT", "v", 0) for i in range(30)]
    rows += [_rec("t", 1, i, f"k{i % 12:02d}", "v", 0) for i in range(24)]
    rows += [_rec("t", 1, 100, " HOT", "v", 0), _rec("t", 1, 101, None, "v", 0)]
    got = [(r["rank"], r.key, r.n) for r in log.hot_keys(_log(spark, rows)).orderBy("rank").collect()]
    assert got[0] == (1, "HOT", 30)
    assert got[1:] == [(i + 2, f"k{i:02d}", 2) for i in range(9)]


def test_partition_skew(spark):
    rows = [_rec("t", 0, i, "A" if i < 3 else "B", "v", 0) for i in range(5)]
    rows += [_rec("t", 1, 0, None, "v", 0)]
    got = {r.partition: (r.n, r.share, r.top_key, r.top_key_n) for r in log.partition_skew(_log(spark, rows)).collect()}
    assert got == {0: (5, 5 / 6, "A", 3), 1: (1, 1 / 6, None, 0)}


def test_consumer_lag(spark):
    rows = [_rec("t", 0, o, "k", "v", 0) for o in range(100, 110)]
    commits = spark.createDataFrame([
        ("g", "t", 0, 105, T0), ("g", "t", 0, 103, T0 + dt.timedelta(hours=1)), ("g", "t", 0, 104, T0 + dt.timedelta(hours=1)),
        ("h", "t", 0, 50, T0), ("g", "t", 7, 1, T0)],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp")
    got = {(r.group_id, r.partition): (r.committed, r.log_start, r.log_end, r.lag)
           for r in log.consumer_lag(commits, _log(spark, rows)).collect()}
    assert got == {("g", 0): (104, 100, 110, 6), ("h", 0): (50, 100, 110, 10), ("g", 7): (1, None, None, None)}


def test_undecodable_and_quarantine(spark):
    rows = [(b"\xff", b"<a/>", "t", 0, 1, T0, 0, None), (b"k", b"\xef\xbb\xbf<a/>", "t", 0, 2, T0, 0, None),
            (b"k", b"<a>\xc3</a>", "t", 0, 3, T0, 0, None), (b"k", b"<a/>", "t", 0, 4, T0, 0, None),
            (None, b'<!DOCTYPE a SYSTEM "x"><a/>', "t", 0, 5, T0, 0, None)]
    df = _log(spark, rows)
    got = {r.offset: (r.bad_key, r.bad_value, r.bom) for r in log.undecodable_payloads(df).collect()}
    assert got == {1: (True, False, False), 2: (False, False, True), 3: (False, True, False)}
    assert [r.offset for r in log.quarantine_unsafe_payloads(df).collect()] == [5]


def test_root_element_counts(spark):
    rows = [_rec("t", 0, 1, "k", '<u:x xmlns:u="urn:a"/>', 0), _rec("t", 0, 2, "k", "<x/>", 0),
            _rec("t", 0, 3, "k", "<x/><y/>", 0), _rec("t", 0, 4, "k", None, 0), _rec("t", 0, 2, "k", "<x/>", 0)]
    got = {(r.root, r.ns): r.n for r in log.root_element_counts(_log(spark, rows)).collect()}
    assert got == {("x", "urn:a"): 1, ("x", ""): 1, (None, None): 2}


def test_approx_distinct_and_sizes(spark):
    rows = [_rec("t", 0, i, f"k{i % 500}", "x" * (i % 100), 0) for i in range(3000)]
    est = log.approx_distinct_keys(_log(spark, rows)).first()
    assert abs(est.keys_est - 500) / 500 < 0.05 and est.records == 3000
    q = log.payload_size_quantiles(_log(spark, rows)).first()
    assert q.n == 3000 and q.max_bytes == 99 and abs(q.p50 - 49) <= 1 and abs(q.p99 - 98) <= 1


def test_key_variants_matches_brute_force(spark):
    keys = ["AC1", "ac1", " AC1 ", "AC2", "AC2", "ac3", None, "AC1"]
    rows = [_rec("t", 0, i, k, "v", 0) for i, k in enumerate(keys)] + [_rec("t", 0, 0, "AC1", "v", 0)]
    got = sorted((r.canonical, r.key, r.n, r.variants) for r in log.key_variants(_log(spark, rows)).collect())
    counts = {}
    for k in keys:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    groups = {}
    for k in counts:
        groups.setdefault(k.strip().upper(), []).append(k)
    want = sorted((c, k, counts[k], len(ks)) for c, ks in groups.items() if len(ks) > 1 for k in ks)
    assert got == want
