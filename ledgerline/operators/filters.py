"""Row filters over the retail tables.

Every filter drops a row whose predicate is null (unknown).  Plain
comparisons and ``IN`` lists on stored columns are pushed into the Parquet
scan; a month chosen by its text prefix is rewritten as a timestamp range
so that it is pushed too.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import expressions as X
from ledgerline.sources import tables


def keep_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def keep_in_any_case(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose value, upper-cased, equals one of ``values`` upper-cased."""
    return df.where(X.status_is_any_case(column, values))


def keep_text_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose timestamp, written ``yyyy-MM-dd HH:mm:ss``, starts with ``prefix``."""
    return df.where(X.starts_with_text(column, prefix))


def keep_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= value <= high``; an inverted range keeps nothing."""
    return df.where(F.col(column).between(low, high))


def keep_not_equal(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where two columns differ; a null on either side drops the row."""
    return df.where(F.col(left) != F.col(right))


def keep_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (empty text and zero are values)."""
    return df.where(F.col(column).isNull())


# ---------------------------------------------------------------- jobs

def run_filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_in(tables.orders(spark, data_dir), "order_status", schemas.FULFILLED_STATUSES)


def run_filter_in_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_in_any_case(tables.orders(spark, data_dir), "order_status", ("Complete", "Closed"))


def run_filter_like_prefix(spark: SparkSession, data_dir: str, prefix: str = "2022-03"
                           ) -> DataFrame:
    return keep_text_prefix(tables.orders(spark, data_dir), "order_date", prefix)


def run_filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_between(tables.items(spark, data_dir), "order_item_subtotal",
                        Decimal("100.0000"), Decimal("500.0000"))


def run_filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_not_equal(tables.items(spark, data_dir), "order_item_subtotal",
                          "order_item_product_price")


def run_filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_null(tables.items(spark, data_dir), "order_item_order_id")


# ------------------------------------------------- reference SQL (DuckDB)

FILTER_IN_SQL = """
SELECT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')
"""

FILTER_IN_NORMALIZED_SQL = """
SELECT * FROM retail_orders WHERE upper(order_status) IN ('COMPLETE', 'CLOSED')
"""

FILTER_LIKE_PREFIX_SQL = """
SELECT * FROM retail_orders WHERE strftime(order_date, '%Y-%m-%d %H:%M:%S') LIKE '2022-03%'
"""

FILTER_BETWEEN_SQL = """
SELECT * FROM order_items WHERE order_item_subtotal BETWEEN 100.0000 AND 500.0000
"""

FILTER_NOT_EQUAL_SQL = """
SELECT * FROM order_items WHERE order_item_subtotal <> order_item_product_price
"""

FILTER_IS_NULL_SQL = """
SELECT * FROM order_items WHERE order_item_order_id IS NULL
"""
