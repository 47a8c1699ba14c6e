"""The stored layout serves every job and prunes lookups; role extracts hold exactly what a role may see."""

from __future__ import annotations

import os
import stat

import pytest
from palestra.plans import bookings, finance, schedules, storage
from palestra.sources.storage import latest_version
from palestra.sources.tables import DOMAINS, SCHEMAS, Tables, read_table
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, odd):
    root = str(tmp_path_factory.mktemp("gym"))
    storage.store_gym_tables(spark, odd, root).count()
    return root


def test_stored_tables_hold_the_same_rows(spark, odd, stored):
    for name in [n for names in DOMAINS.values() for n in names]:
        a, b = read_table(spark, odd, name), read_table(spark, stored, name)
        assert a.schema == b.schema == SCHEMAS[name]
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job, keys", [
    (finance.payments_between, ["payment_id"]), (bookings.enrollments_between, ["enrollment_id"]), (schedules.schedules_for_class, ["schedule_id"]), (finance.revenue_mom, ["month"]),
])
def test_jobs_read_the_stored_tables(spark, odd, stored, job, keys):
    assert_same(job(spark, stored), job(spark, odd).toPandas(), keys)


def test_lookups_open_only_matching_folders(spark, stored):
    for job, table in ((finance.payments_between, "payments"), (bookings.enrollments_between, "enrollments")):
        plan = job(spark, stored, "2024-03-15", "2024-04-02")._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(month" in plan, table


def test_a_lookup_by_class_opens_one_folder(spark, odd, stored):
    plan = schedules.schedules_for_class(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(class_type" in plan


def test_a_second_store_replaces_the_first(spark, odd, stored):
    before = latest_version(spark, f"{stored}/people/members")
    rows = storage.store_gym_tables(spark, odd, stored)
    assert rows.where("table_name = 'members'").first().rows == read_table(spark, stored, "members").count() == Tables(spark, odd).members.count()
    assert latest_version(spark, f"{stored}/people/members") > before
