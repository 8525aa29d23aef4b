"""Feed line verdicts on hand-made lines.

Every line below is made up for the tests, broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.plans import feed

ORDER_LINES = [
    "order_id,order_date,order_product_id,order_status",        # header: skipped
    "",                                                          # blank: skipped
    "1,2021-01-01 00:00:00,7,COMPLETE",
    "2,2021-01-02 10:11:12,,\r",                                 # CR dropped, nulls
    '3,2021-01-03 00:00:00,8,"PENDING, see note"',
    "4,2021-02-30 00:00:00,9,CLOSED",                            # impossible date
    "5a,2021-01-01 00:00:00,9,CLOSED",                           # letter in id
    " 6,2021-01-01 00:00:00,9,CLOSED",                           # leading space
    "7,2021-01-01 00:00:00,9",                                   # field missing
    "8,2021-01-01 00:00:00,9,CLOSED,extra",                      # field extra
    "9,2021/01/01 00:00:00,9,CLOSED",                            # other date format
    '10,2021-01-01 00:00:00,9,"unbalanced',                      # broken quotes
    "11,2021-01-01 00:00:00,9, CLOSED  ",                        # spaces kept
]

ITEM_LINES = [
    "order_item_id,order_item_order_id,order_item_product_id,order_item_quantity,"
    "order_item_subtotal,order_item_product_price",
    "1,10,100,2,20.0000,10.0000",
    "2,,,,,",
    "3,10,100,two,20.0000,10.0000",
    "4,10,100,1,12345678901234.0000,1.0000",                     # 14 integer digits
    "5,10,100,1,1.12345,1.0000",                                 # 5 decimals
    '6,10,100,1,1.0000,"1.0000, see note"',
    "7,10,100,3000000000,1.0000,1.0000",                         # beyond 32 bits
]


def lines(spark, prefix, texts):
    rows = [(f"{prefix}f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_orders_feed_verdicts(spark):
    judged = feed.judge_orders_feed(lines(spark, "orders/", ORDER_LINES))
    verdicts = {r.line_no: r.verdict for r in judged.collect()}
    assert [verdicts[n] for n in (1, 2)] == ["skipped", "skipped"]
    assert {n for n, v in verdicts.items() if v == "valid"} == {3, 4, 5, 13}
    valid = {r.line_no: r for r in feed.feed_orders_validation(
        lines(spark, "orders/", ORDER_LINES)).collect()}
    assert valid[4].order_date == dt.datetime(2021, 1, 2, 10, 11, 12)
    assert valid[4].order_product_id is None and valid[4].order_status is None
    assert valid[5].order_status == "PENDING, see note"
    assert valid[13].order_status == " CLOSED  "
    counts = feed.verdict_counts(judged)
    assert (counts.valid, counts.quarantined, counts.skipped) == (4, 7, 2)


def test_items_feed_verdicts(spark):
    valid = {r.line_no: r for r in feed.feed_items_validation(
        lines(spark, "order_items/", ITEM_LINES)).collect()}
    assert set(valid) == {2, 3}
    assert valid[2].order_item_subtotal == D("20.0000")
    assert valid[3].order_item_order_id is None and valid[3].order_item_product_price is None


def test_other_feed_lines_are_not_judged(spark):
    judged = feed.judge_orders_feed(lines(spark, "order_items/", ITEM_LINES))
    assert judged.count() == 0


def test_every_line_gets_exactly_one_verdict(spark, odd_dir):
    from ledgerline.sources import tables

    lines = tables.feed_lines(spark, odd_dir)
    total = 0
    for judge in (feed.judge_orders_feed, feed.judge_items_feed):
        c = feed.verdict_counts(judge(lines))
        total += c.valid + c.quarantined + c.skipped
    assert total == lines.count()
    quarantined = feed.feed_quarantine(lines)
    assert quarantined.where("reason IS NULL").count() == 0
    assert quarantined.count() == lines.count() - (
        feed.feed_orders_validation(lines).count() + feed.feed_items_validation(lines).count()
        + lines.where("regexp_replace(line, '\\r$', '') = '' OR line IN "
                      "('order_id,order_date,order_product_id,order_status', "
                      "'order_item_id,order_item_order_id,order_item_product_id,"
                      "order_item_quantity,order_item_subtotal,order_item_product_price')").count()
    )
