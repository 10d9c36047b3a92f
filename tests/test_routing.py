"""Routing of a whole job over a small data folder: one case per kind of record."""

import pytest

from fixtures import doc, message, write_folder
from xmlflux.plans import queries as q
from xmlflux.plans import reports
from xmlflux.plans.runs import run_job

# topic, partition, offset, key, value, expected (dest suffix, stage, code) rows
CASES = [
    ("in.a", 0, 10, "k1", doc("a"), [("out", None, None)]),
    ("in.a", 0, 11, "k1", doc("a"), [("out", None, None)]),  # producer resend: a separate record
    ("in.a", 0, 12, "k2", "<doc><id>1</id>", [("out.invalid", "validate", "INVALID_XML"),
                                              ("out.dlq", "validate", "INVALID_XML")]),
    ("in.a", 0, 13, "k3", doc("b", n="12"), [("out.invalid", "validate", "INVALID_XML"),
                                            ("out.dlq", "validate", "INVALID_XML")]),
    ("in.a", 1, 5, "k4", None, [("out.invalid", "validate", "NULL_PAYLOAD"), ("out.dlq", "validate", "NULL_PAYLOAD")]),
    ("in.a", 1, 6, "k5", "", [("out.invalid", "validate", "INVALID_XML"), ("out.dlq", "validate", "INVALID_XML")]),
    ("in.b", 0, 1, "k6", '<!DOCTYPE doc [<!ENTITY x SYSTEM "file:///etc/passwd">]>' + doc("&x;"),
     [("out.invalid", "validate", "INVALID_XML"), ("out.dlq", "validate", "INVALID_XML")]),
    ("in.b", 0, 2, "k7", doc("c", note="halt"), [("out.dlq", "transform", "TRANSFORM_FAILED")]),
    ("in.b", 0, 3, "k8", doc("d", note="extra"), [("out.dlq", "bind", "UNKNOWN_FIELD")]),
    ("in.b", 0, 4, "k9", doc("e", note="drop"), [("out.dlq", "bind", "MISSING_FIELD")]),
    ("in.b", 0, 5, None, "<!#!", [("out.invalid", "validate", "INVALID_XML"), ("out.dlq", "validate", "INVALID_XML")]),
    ("in.b", 0, 6, "k10", doc("f", note="opt"), [("out", None, None)]),
    ("in.b", 0, 7, b"\xffk", "﻿" + doc("g"), [("out.invalid", "validate", "INVALID_XML"),
                                                   ("out.dlq", "validate", "INVALID_XML")]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [message(t, p, o, k, v, minutes=i) for i, (t, p, o, k, v, _) in enumerate(CASES)]
    rows.append(rows[0])  # a verbatim copy of one record
    rows.append(message("other", 0, 1, "k1", doc("z")))  # a topic the job does not read
    return write_folder(spark, str(tmp_path_factory.mktemp("routing")), rows)


def test_every_case_routes_as_expected(spark, folder):
    got = {}
    for r in q.convert_and_route(spark, folder, "t-convert").collect():
        got.setdefault((r.src_topic, r.src_partition, r.src_offset), []).append((r.dest_topic, r.stage, r.code))
    expected = {(t, p, o): sorted(rows) for t, p, o, _, _, rows in CASES}
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_output_values_are_framed_avro_of_the_bound_record(spark, folder):
    rows = {r.src_offset: r for r in q.convert_and_route(spark, folder, "t-convert").collect()
            if r.dest_topic == "out" and r.src_topic == "in.a"}
    # id "a", n "1", opt null: 00, id 11, then 02 61, 02 31, 00
    assert bytes(rows[10].value).hex() == "000000000b" + "0261" + "0231" + "00"
    assert rows[10].schema_id == 11
    opt = [r for r in q.convert_and_route(spark, folder, "t-convert").collect() if r.src_topic == "in.b" and r.src_offset == 6][0]
    assert bytes(opt.value).hex().endswith("0266" + "0231" + "02" + "026f")


def test_error_records_carry_key_text_or_empty(spark, folder):
    dl = {r.offset: r for r in q.dead_letter_records(spark, folder, "t-convert").collect()}
    assert dl[5].key is None and dl[5].OriginalMessageKey == ""
    assert "lineNumber: 1; columnNumber: 3" in dl[5].Exception
    assert dl[7].key == "�k"
    ve = {r.offset: r for r in q.validation_error_records(spark, folder, "t-convert").collect()}
    assert set(ve) == {12, 13, 5, 6, 1, 7}


def test_invariants_hold(spark, folder):
    run = run_job(spark, folder, "t-convert")
    row = reports.routing_invariants(run).first()
    assert row.records == len(CASES)
    assert row.holds_total and row.holds_subset
    assert row.outputs == 3 and row.dead_letters == len(CASES) - 3 and row.validation_errors == 7


def test_error_chain_applies_the_stylesheet_to_invalid_documents(spark, folder):
    chain = {r.offset: r for r in q.error_chain(spark, folder, "t-convert").collect()}
    # schema-invalid but well-formed: the stylesheet runs and succeeds, binding is skipped
    assert [(e.stage, e.code) for e in chain[13].errors] == [("validate", "INVALID_XML")]
    assert chain[10].errors == [] and chain[10].primary_stage is None
    assert chain[2].primary_code == "TRANSFORM_FAILED"


def test_validation_breakdown_classes(spark, folder):
    run = run_job(spark, folder, "t-convert")
    got = {r.reason: r.n for r in reports.validation_breakdown(run).collect()}
    assert got == {"VALID": 6, "NOT_WELL_FORMED": 3, "SCHEMA_INVALID": 1, "NULL_PAYLOAD": 1, "EMPTY": 1,
                   "DOCTYPE": 1}


def test_unknown_field_counts_and_fill_rates(spark, folder):
    run = run_job(spark, folder, "t-convert")
    assert [(r.name, r.n) for r in reports.unknown_field_counts(run).collect()] == [("extra", 1)]
    fill = {r.field: (r.records, r.null_n, r.empty_n, r.filled_n) for r in reports.field_fill_rates(run).collect()}
    assert fill == {"id": (3, 0, 0, 3), "n": (3, 0, 0, 3), "opt": (3, 2, 0, 1)}


def test_flatten_and_bind_views(spark, folder):
    flat = q.flatten_xml(spark, folder, "t-convert").where("offset = 3").orderBy("pos").collect()
    assert [(r.pos, r.name, r.text) for r in flat] == [(1, "id", "d"), (2, "n", "1"), (3, "extra", "1")]
    bound = {r.offset: r for r in q.bind_record(spark, folder, "t-convert").where("topic = 'in.b'").collect()}
    assert bound[3].code == "UNKNOWN_FIELD" and bound[3].record is None
    assert bound[4].code == "MISSING_FIELD"
    assert bound[6].code is None and bound[6].record.opt == "o"


def test_job_that_cannot_start_is_refused(spark, tmp_path):
    from xmlflux.sources.config import JobCannotStart

    jobs = {"bad": [p for p in __import__("fixtures").GOOD_JOB if p[0] != "dead-letter-queue"]}
    folder = write_folder(spark, str(tmp_path), [message("in.a", 0, 1, "k", doc("a"))], jobs=jobs)
    with pytest.raises(JobCannotStart):
        q.convert_and_route(spark, folder, "bad")


def test_route_metrics_are_observed_while_writing(spark, folder):
    from pyspark.sql import Observation

    from xmlflux.operators.route import observe_routes

    run = run_job(spark, folder, "t-convert")
    observation = Observation("routes")
    observe_routes(run.published(), run.jobs, observation).write.format("noop").mode("overwrite").save()
    observed = {k: v for k, v in observation.get.items() if v}
    counted = {f"{r.dest_topic}|{r.stage or ''}|{r.code or ''}": r.n for r in reports.route_counts(run).collect()}
    assert observed == counted


def test_error_patterns_mask_values_and_keep_positions(spark, folder):
    run = run_job(spark, folder, "t-convert")
    rows = reports.error_patterns(run).collect()
    assert sum(r.n for r in rows) == len(CASES) - 3
    junk = [r for r in rows if r.line == 1 and r.column == 3]
    assert [r.pattern for r in junk] == [
        "org.xml.sax.SAXParseException; The markup in the document preceding the root element must be well-formed."]
    assert all("lineNumber" not in r.pattern for r in rows)


def test_only_xml_1_0_documents_are_valid(spark, tmp_path):
    rows = [message("in.a", 0, 1, "k", '<?xml version="1.1"?>' + doc("a")),
            message("in.a", 0, 2, "k", "<?xml version='1.0' encoding='UTF-8'?>" + doc("b")),
            message("in.a", 0, 3, "k", doc("c"))]
    folder = write_folder(spark, str(tmp_path), rows)
    got = {r.offset: (r.is_valid, r.code) for r in q.validate_xml(spark, folder, "t-convert").collect()}
    assert got == {1: (False, "INVALID_XML"), 2: (True, None), 3: (True, None)}


def test_resume_from_commits_reads_from_the_commit_in_force(spark, tmp_path):
    import datetime as dt

    from fixtures import T0

    rows = [message("in.a", p, o, f"k{o}", doc(f"d{o}")) for p in (0, 1, 2) for o in range(10, 20)]
    commits = [
        ("t-convert", "in.a", 0, 12, T0, None),
        ("t-convert", "in.a", 0, 15, T0 + dt.timedelta(hours=1), None),  # latest commit wins
        ("t-convert", "in.a", 0, 14, T0 + dt.timedelta(hours=1), None),  # tie: larger offset wins
        ("t-convert", "in.a", 1, 3, T0, None),  # below the first offset: read from the start
        ("other-group", "in.a", 2, 18, T0, None),  # another group's commit does not count
    ]
    folder = write_folder(spark, str(tmp_path / "data"), rows, commits=commits)
    log_path = str(tmp_path / "commits")
    got = q.resume_from_commits(spark, folder, "t-convert", commit_log=log_path).collect()
    read = sorted({(r.src_partition, r.src_offset) for r in got})
    assert read == [(0, o) for o in range(15, 20)] + [(p, o) for p in (1, 2) for o in range(10, 20)]
    new = {(r.partition, r.committed_offset) for r in spark.read.parquet(log_path).collect()}
    assert new == {(0, 20), (1, 20), (2, 20)}


def test_retried_topic_write_leaves_no_duplicates(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from xmlflux.sources.sinks import read_topic, write_topics

    rows = q.convert_and_route(spark, folder, "t-convert").select(
        F.col("dest_topic").alias("topic"), F.encode("key", "UTF-8").alias("key"), "value",
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
    root = str(tmp_path / "topics")
    write_topics(rows, root)
    write_topics(rows, root)  # the same run again, as after a failure
    assert read_topic(spark, root, "out.dlq").count() == len(CASES) - 3
    assert read_topic(spark, root, "out").count() == 3


def test_avro_files_read_back_as_the_output_records(spark, folder):
    got = sorted(tuple(r) for r in q.write_avro_files(spark, folder, "t-convert").collect())
    want = sorted(tuple(r.record) for r in q.output_records(spark, folder, "t-convert").collect())
    assert got == want and len(got) == 3
    published = {bytes(r.value) for r in q.write_records(spark, folder, "t-convert").collect()}
    assert published == {bytes(r.value) for r in q.convert_and_route(spark, folder, "t-convert").collect()
                         if r.dest_topic == "out"}
