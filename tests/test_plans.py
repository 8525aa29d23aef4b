"""Physical plans: pushed filters, pruned columns, join strategies, no Python."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import joins
from ledgerline.plans import orders
from ledgerline.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def both(spark, data_dir):
    return tables.orders(spark, data_dir), tables.items(spark, data_dir)


def test_month_becomes_a_pushed_timestamp_range(both):
    o, i = both
    text = plan(orders.monthly_order_lines(o, i, "2022-03"))
    assert "GreaterThanOrEqual(order_date,2022-03-01T00:00)" in text
    assert "LessThan(order_date,2022-04-01T00:00)" in text


def test_broadcast_side_is_the_small_one(spark, both):
    o, i = both
    small = o.where("order_date >= '2022-03-14' AND order_date < '2022-03-16'")
    text = plan(joins.join_broadcast(small, i))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_broadcast_falls_back_above_the_limit(both):
    o, i = both
    hinted, shipped = joins.broadcast_if_small(o, max_bytes=10)
    assert not shipped and "ResolvedHint" not in optimized(hinted)


@pytest.mark.parametrize("build", [
    lambda o, i: orders.monthly_order_lines(o, i, "2022-03"),
    lambda o, i: joins.join_left(o, i),
])
def test_no_python_in_the_plan(both, build):
    df = build(*both)
    df.collect()
    text = plan(df)
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "*(" in text


def test_left_join_shuffles_the_orders_once(spark, both):
    o, i = both
    key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    old, old_aqe = spark.conf.get(key), spark.conf.get(aqe_key, None)
    spark.conf.set(key, "-1")
    spark.conf.set(aqe_key, "-1")
    try:
        df = joins.join_left(o, i)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(key, old)
        spark.conf.unset(aqe_key) if old_aqe is None else spark.conf.set(aqe_key, old_aqe)
    assert "ReusedExchange" in final
