"""Laws that tie the reports together, checked on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerline.plans import orders
from ledgerline.sources import tables


def test_order_counts_sum_to_rows(spark, odd_dir):
    o = tables.orders(spark, odd_dir)
    total = orders.order_count_by_date(o).agg(F.sum("order_count")).first()[0]
    assert total == o.count()


def test_fulfilled_orders_ignore_case_of_the_filter(spark, odd_dir):
    o = tables.orders(spark, odd_dir)
    a = orders.fulfilled_orders(o, ("complete", "closed")).count()
    b = orders.fulfilled_orders(o, ("COMPLETE", "Closed")).count()
    assert a == b == orders.fulfilled_orders(o).count()
