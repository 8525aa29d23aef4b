"""A hot order id holding a third of all lines: same rows, split work."""

from __future__ import annotations

import collections
import contextlib

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import joins
from ledgerline.sources import tables

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed(spark, odd_dir):
    o, i = tables.orders(spark, odd_dir), tables.items(spark, odd_dir)
    hot = o.agg(F.min("order_id")).first()[0]
    # every third line is moved onto one order; the lines are read in several
    # partitions, as many input files would be, since a skewed partition is
    # split along the map tasks that wrote it
    moved = i.withColumn(
        "order_item_order_id",
        F.when(F.abs(F.xxhash64("order_item_id", "order_item_subtotal")) % 3 == 0, F.lit(hot))
        .otherwise(F.col("order_item_order_id")),
    ).repartition(8)
    return o.repartition(4), moved


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_inner_join_splits_the_hot_order(spark, skewed):
    o, i = skewed
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false",
                          "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = bag(joins.join_inner(o, i))
    with settings(spark, SKEW_SETTINGS):
        df = joins.join_inner(o, i)
        assert "skew=true" in final_plan(df)
        assert bag(df) == expected
