"""Reports on small hand-built tables with nulls, repeats, orphans and times of day.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline import schemas
from ledgerline.plans import orders

T = dt.datetime


@pytest.fixture(scope="module")
def small(spark):
    o = spark.createDataFrame([
        (1, T(2013, 7, 25), 101, "COMPLETE"),
        (2, T(2013, 7, 25), 102, "CLOSED"),
        (3, T(2013, 7, 25, 9, 30), 103, "complete"),
        (4, T(2013, 7, 31, 23, 59, 59), 104, "PENDING_PAYMENT"),
        (5, T(2013, 8, 1), 105, "COMPLETE"),
        (6, T(2013, 7, 26), 106, "CLOSED"),
        (7, None, 107, "COMPLETE"),
        (8, T(2013, 7, 30), 108, None),
    ], schemas.ORDERS)
    i = spark.createDataFrame([
        (1, 1, 10, 2, D("20.0000"), D("10.0000")),
        (2, 1, 11, 1, D("0.1250"), D("0.1250")),
        (3, 2, 10, 3, D("31.0000"), D("10.0000")),
        (4, 3, 10, 1, D("10.0000"), D("10.0000")),
        (5, 4, 12, 1, D("7.5000"), D("7.5000")),
        (6, 5, 12, 2, D("15.0000"), D("7.5000")),
        (6, 5, 12, 1, D("7.5000"), D("7.5000")),
        (7, 7, 10, 1, D("10.0000"), D("10.0000")),
        (8, 8, 13, 1, None, D("4.0000")),
        (9, 99, 10, 1, D("10.0000"), D("10.0000")),
        (10, None, 10, 1, D("5.0000"), None),
        (11, 1, 10, 1, None, D("10.0000")),
    ], schemas.ITEMS)
    return o, i


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_fulfilled_orders_any_case_null_fails(small):
    o, _ = small
    ids = sorted(r.order_id for r in orders.fulfilled_orders(o).collect())
    assert ids == [1, 2, 3, 5, 6, 7]


def test_order_count_keeps_time_of_day_and_null_group(small):
    o, _ = small
    got = as_dict(orders.order_count_by_date(o), "order_date", "order_count")
    assert len(got) == 7 and got[T(2013, 7, 25)] == 2 and got[None] == 1
    assert got[T(2013, 7, 25, 9, 30)] == 1


def test_monthly_order_lines_title_cases(small):
    o, i = small
    rows = orders.monthly_order_lines(o, i, "2013-07").collect()
    assert sorted(r.order_item_id for r in rows) == [1, 2, 3, 4, 11]
    assert {r.order_status for r in rows if r.order_id == 3} == {"Complete"}
    assert {r.date for r in rows if r.order_id == 3} == {"2013-07-25"}


def test_title_case_of_ligatures_begins_with_one_capital(spark):
    from ledgerline.functions import expressions as X

    df = spark.createDataFrame([("\ufb01nished ORDER",)], "s string")
    assert df.select(X.title_case("s")).first()[0] == "Finished Order"
