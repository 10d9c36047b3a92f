"""The views of single steps hold the rows that their step gives, worked out here from the messages themselves."""

import pytest

from fixtures import doc, message, write_folder
from xmlflux.plans import queries as q

LOG = [
    message("in.a", 0, 1, "k1", doc("é", "7")), message("in.a", 0, 2, b"k\xff", None), message("in.b", 1, 1, None, "<bad"),
    message("in.b", 1, 2, "k1", doc("b", note="opt")), message("in.a", 0, 1, "k1", doc("é", "7")), message("other", 0, 1, "k", doc("x")),
    message("in.b", 1, 3, "k2", doc("c", note="halt")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("views") / "cfg"), LOG)


def _rows(df, *columns):
    return sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in df.select(*columns).collect()), key=repr)


def _string(text):
    data = text.encode()
    return bytes([2 * len(data)]) + data


def test_reading_and_status(spark, folder):
    own = sorted({(m[2], m[3], m[4]): m for m in LOG if m[2] != "other"}.items())
    assert _rows(q.read_topics(spark, folder, "t-convert"), "topic", "partition", "offset", "key", "value") == sorted(
        ((*at, m[0], m[1]) for at, m in own), key=repr)
    assert _rows(q.flag_null_payloads(spark, folder, "t-convert"), "topic", "offset", "null_payload") == sorted(
        ((at[0], at[2], m[1] is None) for at, m in own), key=repr)
    text = [None if m[0] is None else m[0].decode("utf-8", "replace") for _, m in own]
    found = _rows(q.with_status(spark, folder, "t-convert"), "topic", "offset", "key_text", "is_valid", "errors")
    assert found == sorted(((at[0], at[2], key, False, []) for (at, _), key in zip(own, text, strict=True)), key=repr)


def test_records_and_their_bytes(spark, folder):
    # fields id, n and the union opt, whose null branch comes first
    bodies = {("in.a", 1): _string("é") + _string("7") + b"\0", ("in.b", 2): _string("b") + _string("1") + b"\2" + _string("o")}
    assert _rows(q.encode_avro(spark, folder, "t-convert"), "src_topic", "src_offset", "body") == sorted((*at, b) for at, b in bodies.items())
    framed = sorted((*at, 11, b"\0\0\0\0\x0b" + b) for at, b in bodies.items())
    assert _rows(q.attach_schema_id(spark, folder, "t-convert"), "src_topic", "src_offset", "schema_id", "value") == framed
    records = q.unwrap_record(spark, folder, "t-convert")
    assert set(records.columns) == {"key", "src_topic", "src_partition", "src_offset", "record"}
    assert _rows(records, "key", "record.id", "record.n", "record.opt") == [("k1", "b", "1", "o"), ("k1", "é", "7", None)]


def test_counters_of_a_run(spark, folder):
    found = {(r.dest_topic, r.stage, r.code): r.n for r in q.observe_routes(spark, folder, "t-convert").where("n > 0").collect()}
    assert found == {
        ("out", None, None): 2, ("out.invalid", "validate", "NULL_PAYLOAD"): 1, ("out.dlq", "validate", "NULL_PAYLOAD"): 1,
        ("out.invalid", "validate", "INVALID_XML"): 1, ("out.dlq", "validate", "INVALID_XML"): 1, ("out.dlq", "transform", "TRANSFORM_FAILED"): 1}
