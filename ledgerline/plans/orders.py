"""Order extracts and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import expressions as X
from ledgerline.operators import joins
from ledgerline.sources import tables


def fulfilled_orders(orders: DataFrame, statuses=schemas.FULFILLED_STATUSES) -> DataFrame:
    """Orders whose status is COMPLETE or CLOSED in any letter case, unchanged.

    Upper-casing is the only normalisation: padded, tabbed, zero-width,
    accented or full-width statuses do not qualify, nor does a null.
    """
    return orders.where(X.status_is_any_case("order_status", statuses))


def order_count_by_date(orders: DataFrame) -> DataFrame:
    """Number of order rows per order timestamp, all statuses.

    The group is the full timestamp, not the calendar day; null dates form
    one group; repeated rows each count.
    """
    return orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count"))


def monthly_order_lines(orders: DataFrame, items: DataFrame, month: str,
                        statuses=schemas.FULFILLED_STATUSES) -> DataFrame:
    """One row per line of a month's fulfilled orders.

    An order qualifies when its date lies in ``month`` (``yyyy-MM``; a
    timestamp range pushed into the scan) and its title-cased status is
    ``Complete`` or ``Closed``.  The status is returned title-cased and the
    order's day as ``yyyy-MM-dd`` text.  The lines scan is narrowed to the
    month's order-id range before the join.
    """
    picked = orders.where(X.in_month("order_date", month)).select(
        "order_id", "order_product_id",
        X.title_case("order_status").alias("order_status"),
        X.day_text("order_date").alias("date"),
    ).where(F.col("order_status").isin([s[:1].upper() + s[1:].lower() for s in statuses]))
    lines = joins.within_key_range(items, picked).select(
        "order_item_id", "order_item_order_id", "order_item_quantity",
        "order_item_subtotal", "order_item_product_price",
    )
    return picked.join(lines, picked["order_id"] == lines["order_item_order_id"], "inner")


# ---------------------------------------------------------------- jobs

def run_fulfilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilled_orders(tables.orders(spark, data_dir))


def run_order_count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_count_by_date(tables.orders(spark, data_dir))


def run_monthly_order_lines(spark: SparkSession, data_dir: str, month: str = "2022-03"
                            ) -> DataFrame:
    return monthly_order_lines(tables.orders(spark, data_dir), tables.items(spark, data_dir),
                               month)


# ------------------------------------------------- reference SQL (DuckDB)

FULFILLED_ORDERS_SQL = """
SELECT order_id, order_date, order_product_id, order_status
FROM retail_orders WHERE upper(order_status) IN ('COMPLETE', 'CLOSED')
"""

ORDER_COUNT_BY_DATE_SQL = """
SELECT order_date, count(*) AS order_count FROM retail_orders GROUP BY order_date
"""

MONTHLY_ORDER_LINES_SQL = """
WITH picked AS (
  SELECT order_id, order_product_id,
         upper(substr(order_status, 1, 1)) || lower(substr(order_status, 2)) AS order_status,
         strftime(order_date, '%Y-%m-%d') AS date
  FROM retail_orders
  WHERE order_date >= TIMESTAMP '2022-03-01 00:00:00'
    AND order_date < TIMESTAMP '2022-04-01 00:00:00'
)
SELECT p.order_id, p.order_product_id, p.order_status, p.date,
       i.order_item_id, i.order_item_order_id, i.order_item_quantity,
       i.order_item_subtotal, i.order_item_product_price
FROM picked p JOIN order_items i ON p.order_id = i.order_item_order_id
WHERE p.order_status IN ('Complete', 'Closed')
"""
