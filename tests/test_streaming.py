"""Streaming conversion equals batch conversion, across restarts; the keyed table merges idempotently."""

import pyspark.sql.functions as F

from fixtures import doc, message, write_folder
from xmlflux.plans import queries as q
from xmlflux.sources.tables import MESSAGE_SCHEMA
from xmlflux.streaming.convert import read_message_stream, start_convert_stream, start_hourly_route_counts

BATCHES = [
    [message("in.a", 0, 1, "k1", doc("a")), message("in.a", 0, 2, "k2", "<bad"), message("in.b", 0, 1, "k3", doc("b", note="halt"))],
    [message("in.a", 0, 3, "k1", doc("c"), minutes=-600), message("in.a", 0, 1, "k1", doc("a"))],  # late, and a repeat
    [message("in.b", 0, 2, None, None, minutes=90), message("in.a", 0, 4, "k4", doc("d", note="extra"))],
]


def _rows(df):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    config = write_folder(spark, str(tmp_path / "cfg"), [m for b in BATCHES for m in b])
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # a fresh query each time: the job stops after draining and resumes from its checkpoint
        query = start_convert_stream(read_message_stream(spark, landing, files_per_batch=1), spark, config,
                                     "t-convert", out, ck)
        query.awaitTermination()
    streamed = spark.read.parquet(out).select(
        "dest_topic", "src_topic", "src_partition", "src_offset", "key", "stage", "code", "schema_id", "value")
    batch = q.convert_and_route(spark, config, "t-convert")
    assert _rows(streamed) == _rows(batch)
    # running again over nothing new adds nothing
    start_convert_stream(read_message_stream(spark, landing), spark, config, "t-convert", out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == batch.count()


def test_hourly_counts_include_late_records(spark, tmp_path):
    config = write_folder(spark, str(tmp_path / "cfg"), [m for b in BATCHES for m in b])
    landing = str(tmp_path / "landing")
    for batch in BATCHES:
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    start_hourly_route_counts(read_message_stream(spark, landing, files_per_batch=1), spark, config, out, ck
                              ).awaitTermination()
    got = {(r.dest_topic, r.window_start.hour, r.n) for r in spark.read.parquet(out).collect()}
    total = sum(n for _, _, n in got)
    assert total == q.convert_and_route(spark, config, "t-convert").count()
    assert ("out", 14, 1) in got  # the record stamped ten hours early is counted in its own hour


def test_stream_progress_carries_route_counters(spark, tmp_path):
    config = write_folder(spark, str(tmp_path / "cfg"), [m for b in BATCHES for m in b])
    landing = str(tmp_path / "landing")
    for batch in BATCHES:
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = start_convert_stream(read_message_stream(spark, landing, files_per_batch=1), spark, config,
                                 "t-convert", str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    totals = {}
    for progress in query.recentProgress:
        for name, n in progress.observedMetrics.get("routes", {}).asDict().items():
            totals[name] = totals.get(name, 0) + n
    batch = q.convert_and_route(spark, config, "t-convert").groupBy("dest_topic", "stage", "code").count().collect()
    assert {k: v for k, v in totals.items() if v} == {
        f"{r.dest_topic}|{r.stage or ''}|{r.code or ''}": r["count"] for r in batch}
