"""Lasting topics hold each message once, at a place that never changes, however runs are split or repeated."""

import random

import pytest

from fixtures import doc, message, write_folder
from xmlflux.operators.offsets import RANGES, extended, outside
from xmlflux.plans import queries as q
from xmlflux.sources.config import start_job
from xmlflux.sources.tables import MESSAGE_SCHEMA, ConfigTables
from xmlflux.streaming import topics
from xmlflux.streaming.convert import read_message_stream
from xmlflux.streaming.topics import append_records, read_log, start_publish_stream

HEADERS = [("trace", bytearray(b"1"))]
BATCHES = [
    [message("in.a", 0, 3, "k1", doc("a"), headers=HEADERS), message("in.a", 0, 1, "k1", "<bad"), message("in.b", 0, 1, None, doc("b"))],
    [message("in.a", 0, 2, "k1", doc("c"), minutes=-600), message("in.a", 0, 3, "k1", doc("a"), headers=HEADERS)],  # a copy
    [message("in.b", 0, 2, "k2", None, minutes=90), message("in.b", 0, 3, "k1", doc("d", note="extra")), message("other", 0, 1, "k", "x")],
]


def _plain(x):
    if isinstance(x, (bytes, bytearray)):
        return bytes(x)
    return [_plain(y) for y in x] if isinstance(x, (list, tuple)) else x


def _rows(df):
    return sorted(([_plain(v) for v in r] for r in df.collect()), key=repr)


@pytest.fixture()
def folder(spark, tmp_path):
    return write_folder(spark, str(tmp_path / "cfg"), [m for b in BATCHES for m in b])


def _check(spark, log, folder):
    held = read_log(spark, log)
    run = q.convert_and_route(spark, folder, "t-convert")
    same = ["src_topic", "src_partition", "src_offset", "value"]
    assert _rows(held.select("topic", *same)) == _rows(run.select("dest_topic", *same))
    places, keys = {}, {}
    for r in held.collect():
        places.setdefault((r.topic, r.partition), []).append(r.offset)
        if r.key is not None:
            assert keys.setdefault((r.topic, bytes(r.key)), r.partition) == r.partition
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    return held


def test_later_and_repeated_runs_only_append(spark, tmp_path, folder):
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    before = []
    for i, batch in enumerate([*BATCHES, []]):
        if batch:
            spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # every other run has lost its checkpoint and reads all files again
        start_publish_stream(read_message_stream(spark, landing, files_per_batch=1), spark, folder, "t-convert", log,
                             str(tmp_path / f"checkpoint-{i // 2}"), partitions=2).awaitTermination()
        now = _rows(read_log(spark, log))
        assert all(row in now for row in before)
        before = now
    held = _check(spark, log, folder)
    first = held.where("src_topic = 'in.a' and src_offset = 3").first()
    assert (bytes(first.key), first.headers[0].key, bytes(first.headers[0].value)) == (b"k1", "trace", b"1")
    assert held.where("src_topic = 'in.b' and src_offset = 1").first().key is None


def test_a_run_that_dies_before_its_commit_publishes_nothing(spark, tmp_path, folder, monkeypatch):
    log, job = str(tmp_path / "log"), start_job(ConfigTables(spark, folder), "t-convert")
    first, *rest = (spark.createDataFrame(batch, MESSAGE_SCHEMA) for batch in BATCHES)
    assert append_records(first, job, log) == 1
    published = _rows(read_log(spark, log))

    def dies(*_):
        raise InterruptedError

    for batch in rest:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(topics, "extended", dies)  # the messages are written by then
            append_records(batch, job, log)
    assert _rows(read_log(spark, log)) == published
    assert [append_records(batch, job, log) for batch in [*rest, first]] == [2, 3, 3]
    _check(spark, log, folder)


def test_messages_of_a_partition_keep_their_order(spark, tmp_path):
    rows = [message("in.a", 0, i * 30_000, "k", doc(str(i))) for i in range(40)]
    random.Random(1).shuffle(rows)
    folder = write_folder(spark, str(tmp_path / "cfg"), rows)
    held = read_log(spark, str(tmp_path / "none"))
    assert held.collect() == []
    held = q.publish_stream(spark, folder, "t-convert").orderBy("offset").collect()
    assert [r.src_offset for r in held] == [i * 30_000 for i in range(40)]


def test_ranges_hold_what_was_added(spark):
    draw = random.Random(2)
    held, ranges = set(), spark.createDataFrame([], RANGES)
    for _ in range(4):
        drawn = [("t", p, o) for p in (0, 1) for o in draw.choices(range(65_500, 65_580), k=40)]
        rows = spark.createDataFrame(drawn, "topic string, partition int, offset long")
        fresh = outside(rows, ranges)
        assert sorted(tuple(r) for r in fresh.collect()) == sorted(set(drawn) - held)
        ranges = spark.createDataFrame(extended(ranges, fresh).collect(), RANGES)
        held |= set(drawn)
        spans = [tuple(r) for r in ranges.collect()]
        assert {(t, p, o) for t, p, first, last in spans for o in range(first, last + 1)} == held
        assert len(spans) == sum((t, p, o - 1) not in held for t, p, o in held)
