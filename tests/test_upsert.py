"""Merge rules, conflicts and atomic replacement of table rows.

The (id, value) rows are made up for the tests.
"""

from __future__ import annotations

import collections

import pytest
from ledgerline.plans import tables as table_jobs
from ledgerline.session import scratch_dir

KV = "id bigint, value string"


@pytest.fixture(scope="module")
def database(spark):
    return table_jobs.prepare_database(spark, "retail_tests", scratch_dir(spark, "warehouse"))


def test_table_insert_widens_int_to_bigint(spark, odd_dir, database):
    from ledgerline.sources import tables

    updates = tables.status_updates(spark, odd_dir)
    name = table_jobs.table_insert(spark, updates, database=database)
    stored = spark.table(name)
    assert dict(stored.dtypes)["batch_no"] == "bigint"
    assert stored.count() == updates.count()
