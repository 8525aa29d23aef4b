"""Joins of orders and order lines, and broadcast with a checked size.

All joins are equi-joins on ``order_id = order_item_order_id``.  Null keys
never match and repeated keys multiply rows.

Skew: one order id may carry a large share of the lines.  Inner joins are
planned as sort-merge joins whose skewed partitions adaptive execution
splits.  A left outer join cannot split its right side, so ``join_left``
is built as the inner join plus the unmatched orders; the unmatched orders
come from an anti join against the distinct line keys, which an aggregate
computes map-side first, so a hot key collapses to one row before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import expressions as X
from ledgerline.session import held_setting
from ledgerline.sources import tables

ORDER_KEY = "order_id"
ITEM_KEY = "order_item_order_id"

# Default ceiling for sending a side whole to every executor: 64 MiB.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Spark's setting for automatic broadcast, and the ceiling a caller may hold.
AUTO_BROADCAST_KEY = "spark.sql.autoBroadcastJoinThreshold"
# Per-row bytes assumed for fixed-width values in the size check.
_FIXED_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.TimestampNTZType: 8, T.TimestampType: 8,
    T.DateType: 4, T.BooleanType: 1, T.DoubleType: 8, T.DecimalType: 16,
}


def _keys_match(orders: DataFrame, items: DataFrame):
    return orders[ORDER_KEY] == items[ITEM_KEY]


def join_inner(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order row paired with each of its lines; both key columns kept."""
    return orders.join(items, _keys_match(orders, items), "inner").select(
        *[orders[c] for c in orders.columns], *[items[c] for c in items.columns]
    )


def distinct_line_keys(items: DataFrame) -> DataFrame:
    """The non-null order ids that lines point at, once each."""
    return items.select(ITEM_KEY).where(F.col(ITEM_KEY).isNotNull()).distinct()


def join_anti(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows that no line points at; a null order id is always kept.

    Orders with a null id cannot match and skip the join.  The rest go
    through the same shuffle of non-null orders that an inner join of the
    same tables uses, so a plan holding both (``join_left``) shuffles the
    orders once and reuses the exchange.
    """
    keys = distinct_line_keys(items)
    keyed = orders.where(F.col(ORDER_KEY).isNotNull())
    unmatched = keyed.join(keys, keyed[ORDER_KEY] == keys[ITEM_KEY], "left_anti")
    return unmatched.unionByName(orders.where(F.col(ORDER_KEY).isNull()))


def join_left(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order row with each of its lines, or once with null line columns.

    Same rows as a left outer join, planned as inner join plus anti join so
    that a hot order id on the lines side can be split (see module notes).
    """
    paired = join_inner(orders, items)
    unmatched = join_anti(orders, items).select(
        *[F.col(c) for c in orders.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in items.schema.fields],
    )
    return paired.unionByName(unmatched)


def within_key_range(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order id lies between the smallest and largest id of ``orders``.

    A superset of the lines that can join with ``orders``: the join still
    decides.  The bounds (two numbers from one small aggregate) become a
    range filter in the lines scan, so Parquet skips row groups whose ids lie
    outside it; when order ids grow with time, a few days or a month of
    orders read only the matching stretch of lines.
    """
    low, high = orders.agg(F.min(ORDER_KEY), F.max(ORDER_KEY)).first()
    if low is None:
        return lines.where(F.lit(False))
    return lines.where(F.col(ITEM_KEY).between(low, high))


def estimated_bytes(df: DataFrame) -> int:
    """An upper-bound estimate of a DataFrame's in-memory size, by counting.

    One aggregation over ``df`` sums the lengths of its text values and adds
    a fixed width per other value.  Used before broadcasting a side whose
    size depends on the data, so that the choice rests on the actual rows
    rather than on a file-size guess.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = sum(_FIXED_WIDTH.get(type(f.dataType), 16) for f in df.schema.fields
                if f.name not in text_cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.coalesce(F.sum(F.length(c) * 4 + 8), F.lit(0)).alias(f"t{i}")
             for i, c in enumerate(text_cols)]
    row = df.agg(*aggs).first()
    text_bytes = sum(row[f"t{i}"] for i in range(len(text_cols)))
    return int(row["n"] * (fixed + 16) + text_bytes)


def broadcast_if_small(small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES
                       ) -> tuple[DataFrame, bool]:
    """Mark ``small`` for broadcast when its measured size is under ``max_bytes``.

    Returns the (possibly hinted) DataFrame and whether it was hinted.  Above
    the limit the side is left to the planner, which shuffles both sides.
    """
    if estimated_bytes(small) <= max_bytes:
        return F.broadcast(small), True
    return small, False


def join_broadcast(orders: DataFrame, items: DataFrame,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Pair a small set of orders with the large lines table.

    When the orders measure under ``max_bytes`` they are sent whole to every
    executor and the lines are joined where they lie, with no shuffle;
    larger order sets fall back to a shuffled join with the same rows.  The
    lines scan is narrowed to the orders' id range first.
    """
    small, _ = broadcast_if_small(orders, max_bytes)
    return join_inner(small, within_key_range(items, orders))


def held_broadcast_limit(spark: SparkSession, max_bytes: int):
    """Hold Spark's automatic broadcast limit for the actions inside a block."""
    return held_setting(spark, AUTO_BROADCAST_KEY, int(max_bytes))



# ---------------------------------------------------------------- jobs

BROADCAST_WINDOW = (dt.date(2022, 3, 14), dt.date(2022, 3, 16))


def run_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_inner(tables.orders(spark, data_dir), tables.items(spark, data_dir))


def run_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_left(tables.orders(spark, data_dir), tables.items(spark, data_dir))


def run_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_anti(tables.orders(spark, data_dir), tables.items(spark, data_dir))


def run_join_broadcast(spark: SparkSession, data_dir: str,
                       window: tuple[dt.date, dt.date] = BROADCAST_WINDOW) -> DataFrame:
    orders = tables.orders(spark, data_dir).where(X.in_half_open("order_date", *window))
    return join_broadcast(orders, tables.items(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

JOIN_INNER_SQL = """
SELECT o.*, i.* FROM retail_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
"""

JOIN_LEFT_SQL = """
SELECT o.*, i.* FROM retail_orders o LEFT JOIN order_items i
  ON o.order_id = i.order_item_order_id
"""

JOIN_ANTI_SQL = """
SELECT o.* FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""

JOIN_BROADCAST_SQL = """
SELECT o.*, i.* FROM retail_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
WHERE o.order_date >= TIMESTAMP '2022-03-14 00:00:00'
  AND o.order_date < TIMESTAMP '2022-03-16 00:00:00'
"""
