"""Job-level facts on the smallest data folder: start-up verdicts, registry ids and routing laws."""

import os

import pytest

from conftest import data_root
from xmlflux.plans import queries as q


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_start_up_verdicts(spark, folder):
    got = {r.job: (r.ok, r.reason) for r in q.check_job_startup(spark, folder).collect()}
    # a job names files that do not exist, another lacks its dead-letter queue
    assert got["fills-convert"] == (False, "MISSING_FILE")
    assert got["orders-audit"] == (False, "MISSING_PROPERTY")
    assert all(got[j] == (True, None) for j in ("orders-convert", "accounts-convert", "positions-convert"))


def test_registry_ids_of_started_jobs(spark, folder):
    rows = {(r.job, r.destination): r for r in q.registry_coverage(spark, folder).collect()}
    for job in ("orders-convert", "accounts-convert", "positions-convert"):
        for dest in ("output", "validation_error", "dead_letter"):
            assert rows[(job, dest)].ids == 1 and rows[(job, dest)].schema_id is not None
    # the accounts job writes the older of two registered versions
    acc = rows[("accounts-convert", "output")]
    assert acc.schema_id != acc.latest_id
    drift = {(r.job, r.version): r.added_fields for r in q.schema_drift(spark, folder).collect()}
    assert drift[("accounts-convert", 2)] == ["phone"]


def test_routing_laws_on_real_data(spark, folder):
    rows = q.routing_invariants(spark, folder).collect()
    assert {r.job for r in rows} == {"orders-convert", "accounts-convert", "positions-convert"}
    assert all(r.holds_total and r.holds_subset and r.records > 0 for r in rows)
    published = q.convert_all_jobs(spark, folder)
    assert published.count() == sum(r.outputs + r.validation_errors + r.dead_letters for r in rows)
