"""The command line runs a job and writes its result as Parquet."""

import os

from conftest import data_root
from xmlflux.__main__ import main


def test_cli_writes_job_results(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    main(["hot_keys", folder, str(tmp_path / "hot")])
    assert spark.read.parquet(str(tmp_path / "hot")).columns == ["topic", "rank", "key", "n"]
    main(["validate_xml", folder, str(tmp_path / "valid"), "--job", "positions-convert"])
    topics = {r.topic for r in spark.read.parquet(str(tmp_path / "valid")).select("topic").distinct().collect()}
    assert topics == {"positions"}
