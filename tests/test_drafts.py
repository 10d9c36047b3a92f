"""Drafted job files make a job that starts and converts the documents they were drafted from."""

import pytest

from fixtures import FILES, message, write_folder
from xmlflux.plans import drafts
from xmlflux.plans import queries as q
from xmlflux.sources.tables import MESSAGE_SCHEMA

# made up for the test
TOPICS = {
    "plain": ["<a><b>1</b><c x='1'/></a>", "<a y='2'><b/><c/><d><e>t</e></d></a>", "<a><b>1</b><b>2</b><c>3</c></a>", "<a><c/><d/></a>"],
    "any.order": ["<a><b/><c/></a>", "<a><c/><b/></a>", "<a>text<b/></a>", "<a>only text</a>", "<a/>"],
    "spaces": ["<p:a xmlns:p='urn:p'><p:b>1</p:b><c/></p:a>", "<a xmlns='urn:p' xmlns:q='http://q/x' q:z='1' xml:lang='en'><b>2</b><q:b><q:i/></q:b></a>"],
    "names": ["<a-b><x.y><id>1</id></x.y><z><id>2</id><é>3</é></z><z_id>4</z_id></a-b>"],
}


@pytest.fixture(scope="module")
def drafted(spark):
    rows = [message(t, 0, i, "k", text) for t, texts in TOPICS.items() for i, text in enumerate([*texts, "<bad", None])]
    rows.append(message("plain", 0, 99, "k", "<other/>"))
    return drafts.draft_job_files(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()


def test_each_root_has_its_files(drafted):
    assert sorted({(r.topic, r.root, r.documents) for r in drafted}) == [
        ("any.order", "/a", 5), ("names", "/a-b", 1), ("plain", "/a", 4), ("plain", "/other", 1), ("spaces", "/{urn:p}a", 2)]
    assert len(drafted) == 15


def test_drafted_jobs_convert_their_documents(spark, drafted, tmp_path):
    files = {p: f for p, f in FILES.items() if p.startswith("bundled/")}
    jobs, registry = {}, [("invalid-value", 1, 1, FILES["bundled/validation-error.avsc"][1]), ("dlq-value", 1, 2, FILES["bundled/dead-letter.avsc"][1])]
    for r in drafted:
        if r.root != "/other":
            files[f"{r.topic}.{r.kind}"] = (r.kind, r.content)
            jobs[r.topic] = [("input-topics", r.topic), ("xsd-file", f"{r.topic}.xsd"), ("xsl-file", f"{r.topic}.xslt"), ("avro-file", f"{r.topic}.avsc"),
                             ("output-topic", f"{r.topic}.out"), ("validation-error-topic", "invalid"), ("dead-letter-queue", "dlq")]
            if r.kind == "avsc":
                registry.append((f"{r.topic}.out-value", 1, 10 + len(registry), r.content))
    # a document unlike those seen is refused: c comes before b
    log = [message(t, 0, i, "k", text) for t, texts in TOPICS.items() for i, text in enumerate(texts)] + [message("plain", 0, 50, "k", "<a><c/><b/></a>")]
    folder = write_folder(spark, str(tmp_path), log, jobs=jobs, files=files, registry=registry)
    assert [r for r in q.check_job_startup(spark, folder).collect() if not r.ok] == []
    failed = q.convert_all_jobs(spark, folder).where("stage is not null").select("src_topic", "src_offset").distinct().collect()
    assert [tuple(r) for r in failed] == [("plain", 50)]
    first = q.output_records(spark, folder, "names").first().record.asDict()
    assert sorted(first.values()) == ["1", "2", "3", "4"]
