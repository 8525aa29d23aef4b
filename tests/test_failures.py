"""Inputs and faults that must not lose rows: awkward paths, long fields, damaged files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import feed
from ledgerline.sources import files
from ledgerline.sources.writers import write_result

ORDER = "1,2021-01-01 00:00:00,5,CLOSED\n"


def test_long_quoted_fields_and_many_fields_get_a_verdict(spark):
    # Made-up lines: a very long quoted status, too many fields, an empty first field.
    lines = [f'7,2021-01-01 00:00:00,5,"{"a" * 200_000},b"', '"x"' + ",1" * 50_000, ',2021-01-01 00:00:00,5,"A, b"']
    df = spark.createDataFrame([("orders/a.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")
    judged = {r.line_no: r for r in feed.judge_orders_feed(df).collect()}
    assert judged[1].verdict == "valid" and len(judged[1].order_status) == 200_002
    assert judged[2].reason == "not 4 fields"
    assert judged[3].reason == "order_id is not a 64-bit integer"


@pytest.mark.parametrize("layout", ["csv", "csv_header", "orc", "parquet"])
def test_orders_keep_their_values_in_every_layout(spark, tmp_path, layout):
    rows = [(1, "", 2), (2, None, None), (3, 'two\nlines, "quoted"', 4)]
    orders = spark.createDataFrame(rows, "order_id long, order_status string, order_product_id long").select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_date"), "order_product_id", "order_status")
    path = str(tmp_path / "orders")
    write_result(orders, path, layout.split("_")[0], header=layout == "csv_header")
    got = files.load_by_layout(spark, path, layout, schemas.ORDERS)
    assert sorted((r.order_id, r.order_status, r.order_product_id) for r in got.collect()) == rows
