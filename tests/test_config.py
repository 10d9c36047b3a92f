"""Job configuration parsing and start-up checks on made-up configuration tables."""

from fixtures import FLAT_AVSC, GOOD_JOB, REGISTRY, doc, message, write_folder
from xmlflux.plans.trials import validate_records
from xmlflux.sources.config import check_job_startup, load_job_config, registry_coverage, start_job
from xmlflux.sources.tables import ConfigTables


def _with(props, **changes):
    out = [(n, changes.get(n.replace("-", "_").replace(".", "_"), v)) for n, v in props]
    return [(n, v) for n, v in out if v is not None]


JOBS = {
    "good": GOOD_JOB,
    "repeated": GOOD_JOB + [("input-topics", "in.a, in.b,"), ("unknown-prop", "x")],
    "no-dlq": _with(GOOD_JOB, dead_letter_queue=None),
    "no-file": _with(GOOD_JOB, xsl_file="xslt/missing.xsl"),
    "bad-xsd": _with(GOOD_JOB, xsd_file="xsd/broken.xsd"),
    "bad-xsl": _with(GOOD_JOB, xsl_file="xslt/broken.xsl"),
    "bad-avsc": _with(GOOD_JOB, avro_file="avro/not-record.avsc"),
    "no-id": _with(GOOD_JOB, output_topic="elsewhere"),
}


def _tables(spark, tmp_dir):
    registry = REGISTRY + [("out-value", 2, 99, FLAT_AVSC.replace('"t"', '"other"'))]
    folder = write_folder(spark, tmp_dir, [message("in.a", 0, 1, "k", doc("a"))], jobs=JOBS, registry=registry)
    return ConfigTables(spark, folder)


def test_load_job_config(spark, tmp_dir):
    rows = {r.job: r for r in load_job_config(_tables(spark, tmp_dir).job_properties).collect()}
    assert rows["good"].topics == ["in.a", "in.b"]
    assert rows["repeated"].topics == ["in.a", " in.b", ""]
    assert rows["no-dlq"].dead_letter_topic is None
    assert rows["good"].registry_url is None


def test_check_job_startup_reasons(spark, tmp_dir):
    got = {r.job: (r.ok, r.reason) for r in check_job_startup(_tables(spark, tmp_dir)).collect()}
    assert got == {
        "good": (True, None), "repeated": (True, None), "no-dlq": (False, "MISSING_PROPERTY"),
        "no-file": (False, "MISSING_FILE"), "bad-xsd": (False, "BAD_XSD"), "bad-xsl": (False, "BAD_STYLESHEET"),
        "bad-avsc": (False, "BAD_AVRO_SCHEMA"), "no-id": (False, "NO_SCHEMA_ID"),
    }


def test_registry_coverage_matches_json_not_text(spark, tmp_dir):
    rows = {(r.job, r.destination): r for r in registry_coverage(_tables(spark, tmp_dir)).collect()}
    good = rows[("good", "output")]
    # the registered text differs in white space only; version 2 is a different schema
    assert (good.ids, good.schema_id, good.latest_id) == (1, 11, 99)
    assert ("no-dlq", "dead_letter") not in rows
    assert rows[("no-id", "output")].ids == 0 and rows[("no-id", "output")].latest_id is None


def test_an_id_registered_under_two_versions_counts_once(spark, tmp_dir):
    registry = REGISTRY + [("out-value", 2, 99, FLAT_AVSC.replace('"t"', '"other"')), ("out-value", 3, 11, FLAT_AVSC)]
    tables = ConfigTables(spark, write_folder(spark, tmp_dir, [message("in.a", 0, 1, "k", doc("a"))], registry=registry))
    out = registry_coverage(tables).where("destination = 'output'").first()
    assert (out.ids, out.schema_id, out.latest_id) == (1, 11, 11)
    assert start_job(tables, "t-convert").output_schema_id == 11


def test_schema_drift_lists_newer_versions_with_field_changes(spark, tmp_dir):
    import json

    from fixtures import FLAT_AVSC
    from xmlflux.sources.config import schema_drift

    newer = json.loads(FLAT_AVSC)
    newer["fields"] = [f for f in newer["fields"] if f["name"] != "opt"] + [{"name": "extra", "type": "string"}]
    registry = REGISTRY + [("out-value", 2, 21, json.dumps(newer))]
    folder = write_folder(spark, tmp_dir, [message("in.a", 0, 1, "k", doc("a"))], registry=registry)
    rows = schema_drift(ConfigTables(spark, folder)).collect()
    assert [(r.destination, r.written_version, r.version, r.added_fields, r.dropped_fields) for r in rows] == [
        ("output", 1, 2, ["extra"], ["opt"])]


def test_reports_are_empty_when_no_job_can_start(spark, tmp_dir):
    from xmlflux.plans import queries as q

    jobs = {"no-dlq": JOBS["no-dlq"]}
    folder = write_folder(spark, tmp_dir, [message("in.a", 0, 1, "k", doc("a"))], jobs=jobs)
    for name in q.REPORT_COLUMNS:
        assert getattr(q, name)(spark, folder).count() == 0, name
    assert q.convert_all_jobs(spark, folder).count() == 0


def test_schemas_include_files_relative_to_themselves(spark, tmp_dir):
    start, end = '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">', "</xs:schema>"
    digit = '<xs:simpleType name="D"><xs:restriction base="xs:integer"><xs:maxInclusive value="9"/></xs:restriction></xs:simpleType>'
    body = '<xs:element name="doc"><xs:complexType><xs:sequence><xs:element name="id"/><xs:element name="n" type="D"/></xs:sequence></xs:complexType></xs:element>'
    include = '<xs:include schemaLocation="{}"/>'.format
    files = {
        "xsd/split.xsd": start + include("parts/all.xsd") + body + end,
        "xsd/parts/all.xsd": start + include("../digit.xsd") + end,
        "xsd/digit.xsd": start + digit + end,
        "xsd/lost.xsd": start + include("parts/none.xsd") + body + end,
        "xsd/outside.xsd": start + include("http://example.invalid/digit.xsd") + body + end,
    }
    jobs = {name: _with(GOOD_JOB, xsd_file=f"xsd/{name}.xsd") for name in ("split", "lost", "outside")}
    rows = [message("in.a", 0, i, "k", doc("a", n=n)) for i, n in enumerate(["9", "10"])]
    more = spark.createDataFrame([(p, "xsd", c) for p, c in files.items()], "path string, kind string, content string")
    tables = ConfigTables(spark, write_folder(spark, tmp_dir, rows, jobs=jobs), more)
    assert {r.job: r.reason for r in check_job_startup(tables).collect()} == {"split": None, "lost": "BAD_XSD", "outside": "BAD_XSD"}
    checked = validate_records(tables, "split").orderBy("offset").collect()
    assert [(r.is_valid, r.code) for r in checked] == [(True, None), (False, "INVALID_XML")]
