"""Runs over dumps of several files, runs with nothing to publish, and what lasts between runs."""

import pytest

from fixtures import doc, message, write_folder
from xmlflux.plans import queries as q

GOOD = [message("in.a", 0, 1, "k1", doc("a")), message("in.a", 0, 2, "k2", doc("b")), message("in.b", 0, 1, "k3", doc("c"))]
BAD = [message("in.a", 0, 3, "k4", "<bad"), message("in.b", 0, 2, "k5", doc("d", note="halt"))]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_every_file_of_the_dump(spark, tmp_path, files):
    source = write_folder(spark, str(tmp_path / "source"), GOOD + BAD)
    data = write_folder(spark, str(tmp_path / "data"), [])
    spark.read.parquet(f"{source}/xml_messages.parquet").repartition(files).write.mode("overwrite").parquet(f"{data}/xml_messages.parquet")
    batch = q.convert_and_route(spark, data, "t-convert")
    assert batch.count() == 6
    assert rows(q.convert_stream(spark, data, "t-convert")) == rows(batch)
    assert sum(r.n for r in q.hourly_route_counts(spark, data).collect()) == 6


def test_runs_without_failures_outputs_or_input_give_no_rows(spark, tmp_path):
    good, bad, none = (write_folder(spark, str(tmp_path / n), m) for n, m in (("good", GOOD), ("bad", BAD), ("none", [])))
    assert q.write_records(spark, good, "t-convert").count() == 3
    assert q.write_validation_errors(spark, good, "t-convert").count() == q.write_dead_letters(spark, good, "t-convert").count() == 0
    assert q.write_records(spark, bad, "t-convert").count() == 0
    assert (q.write_validation_errors(spark, bad, "t-convert").count(), q.write_dead_letters(spark, bad, "t-convert").count()) == (1, 2)
    assert q.convert_and_route(spark, none, "t-convert").count() == 0


def test_topics_keep_the_records_of_all_runs(spark, tmp_path):
    first, second = (write_folder(spark, str(tmp_path / n), m) for n, m in (("first", GOOD[:1]), ("second", GOOD[1:])))
    topics = str(tmp_path / "topics")
    assert q.write_records(spark, first, "t-convert", topics, "monday").count() == 1
    assert q.write_records(spark, second, "t-convert", topics, "tuesday").count() == 3
    assert q.write_records(spark, second, "t-convert", topics, "tuesday").count() == 3  # a retry adds nothing


def test_a_run_starts_where_the_last_one_committed(spark, tmp_path):
    data, log = write_folder(spark, str(tmp_path / "data"), GOOD), str(tmp_path / "log")
    assert q.resume_from_commits(spark, data, "t-convert", log).count() == 3
    assert q.resume_from_commits(spark, data, "t-convert", log).count() == 0


def test_stage_views_split_the_records_between_them(spark, tmp_path):
    data = write_folder(spark, str(tmp_path), GOOD + BAD)
    offsets = lambda df: {(r.topic, r.offset) for r in df.collect()}
    assert offsets(q.filter_invalid(spark, data, "t-convert")) == {("in.a", 3)}
    assert len(offsets(q.with_status(spark, data, "t-convert"))) == 5


def test_xml_1_1_documents_have_no_root(spark, tmp_path):
    data = write_folder(spark, str(tmp_path), [message("in.a", 0, 1, "k", '<?xml version="1.1"?><r/>'), message("in.a", 0, 2, "k", "<r/>")])
    assert sorted((r.root or "", r.n) for r in q.root_element_counts(spark, data).collect()) == [("", 1), ("r", 1)]
