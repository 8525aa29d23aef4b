"""Grouped counts and exact decimal sums.

Aggregates run in two phases: each task combines its own rows per key
(partial aggregation) before the shuffle, so a key that holds a large share
of the rows, such as one best-selling product, sends one partial row per
task rather than all its rows to one place.  Null keys form one group;
sums skip nulls, and a group whose measures are all null sums to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY_SUM
from ledgerline.sources import tables


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key value, repeats counting each time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_sum(measure: str, result_type: str = MONEY_SUM):
    """Sum of a decimal(17,4) measure as decimal(27,4), never rounded."""
    return F.sum(measure).cast(result_type)


def sum_per_key(df: DataFrame, keys: Sequence[str], measure: str,
                name: str = "revenue") -> DataFrame:
    """Exact decimal sum of ``measure`` per key combination."""
    return df.groupBy(*keys).agg(exact_sum(measure).alias(name))


def rounded_sum_per_key(df: DataFrame, keys: Sequence[str], measure: str,
                        scale: int = 2, name: str = "revenue") -> DataFrame:
    """Exact sum per key, then rounded once, half away from zero.

    Rounding each row first and then summing gives a different, wrong total.
    """
    return df.groupBy(*keys).agg(F.round(exact_sum(measure), scale).alias(name))


# ---------------------------------------------------------------- jobs

def run_agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_per_key(tables.items(spark, data_dir), ["order_item_product_id"], "line_count")


def run_agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_per_key(tables.items(spark, data_dir), ["order_item_product_id"],
                       "order_item_subtotal")


def run_agg_sum_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_per_key(tables.items(spark, data_dir),
                       ["order_item_order_id", "order_item_product_id"], "order_item_subtotal")


def run_agg_sum_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_sum_per_key(tables.items(spark, data_dir), ["order_item_product_id"],
                               "order_item_subtotal", scale=2)


# ------------------------------------------------- reference SQL (DuckDB)

AGG_COUNT_SQL = """
SELECT order_item_product_id, count(*) AS line_count FROM order_items
GROUP BY order_item_product_id
"""

AGG_SUM_SQL = """
SELECT order_item_product_id, CAST(sum(order_item_subtotal) AS DECIMAL(27,4)) AS revenue
FROM order_items GROUP BY order_item_product_id
"""

AGG_SUM_MULTI_KEY_SQL = """
SELECT order_item_order_id, order_item_product_id,
       CAST(sum(order_item_subtotal) AS DECIMAL(27,4)) AS revenue
FROM order_items GROUP BY order_item_order_id, order_item_product_id
"""

AGG_SUM_ROUNDED_SQL = """
SELECT order_item_product_id,
       CAST(round(CAST(sum(order_item_subtotal) AS DECIMAL(27,4)), 2) AS DECIMAL(26,2)) AS revenue
FROM order_items GROUP BY order_item_product_id
"""
