"""Column selection, naming, derivation and removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import expressions as X
from ledgerline.sources import tables
from ledgerline.sources.files import project_case_insensitive

ITEM_PROJECTION = (
    "order_item_id", "order_item_order_id", "order_item_quantity",
    "order_item_subtotal", "order_item_product_price",
)


def with_day_text(orders: DataFrame) -> DataFrame:
    """Orders plus ``date``, the calendar day of ``order_date`` as text.

    ``withColumn`` replaces an existing ``date`` column in place.
    """
    return orders.withColumn("date", X.day_text("order_date"))


def line_amounts(items: DataFrame) -> DataFrame:
    """Line id and the exact quantity x price, named ``line_amount``."""
    return items.select(
        "order_item_id",
        X.line_amount("order_item_quantity", "order_item_product_price").alias("line_amount"),
    )


# ---------------------------------------------------------------- jobs

def run_project_columns(spark: SparkSession, data_dir: str,
                        columns=ITEM_PROJECTION) -> DataFrame:
    return project_case_insensitive(tables.items(spark, data_dir), list(columns))


def run_project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_amounts(tables.items(spark, data_dir))


def run_derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_text(tables.orders(spark, data_dir))


def run_drop_column(spark: SparkSession, data_dir: str, column: str = "order_date"
                    ) -> DataFrame:
    return tables.orders(spark, data_dir).drop(column)


# ------------------------------------------------- reference SQL (DuckDB)

PROJECT_COLUMNS_SQL = """
SELECT order_item_id, order_item_order_id, order_item_quantity,
       order_item_subtotal, order_item_product_price
FROM order_items
"""

PROJECT_ALIAS_SQL = """
SELECT order_item_id,
       CAST(order_item_quantity * order_item_product_price AS DECIMAL(28,4)) AS line_amount
FROM order_items
"""

DERIVE_COLUMN_SQL = """
SELECT *, strftime(order_date, '%Y-%m-%d') AS date FROM retail_orders
"""

DROP_COLUMN_SQL = """
SELECT order_id, order_product_id, order_status FROM retail_orders
"""
