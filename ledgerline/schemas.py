"""Schemas of the four retail tables and of the CSV feeds that deliver them.

No table declares a key: repeated rows, repeated ids, nulls and orphans are
all expected, and every job states what it does with them.
"""

from pyspark.sql import types as T

ORDERS_DDL = (
    "order_id bigint, order_date timestamp_ntz, order_product_id bigint, order_status string"
)
ITEMS_DDL = (
    "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
    "order_item_quantity int, order_item_subtotal decimal(17,4), "
    "order_item_product_price decimal(17,4)"
)
STATUS_UPDATES_DDL = (
    "update_id bigint, batch_no int, order_id bigint, order_status string, "
    "updated_at timestamp_ntz"
)
FEED_LINES_DDL = "file_name string, line_no bigint, line string"

_MONEY = T.DecimalType(17, 4)

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_product_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])
ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", _MONEY),
    T.StructField("order_item_product_price", _MONEY),
])
STATUS_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
STATUS_TABLE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_COLUMNS = ORDERS.fieldNames()
ITEM_COLUMNS = ITEMS.fieldNames()
STATUS_COLUMNS = ["order_id", "order_status"]

# Header lines of the two CSV feeds: the column names joined by commas.
ORDERS_HEADER = ",".join(ORDER_COLUMNS)
ITEMS_HEADER = ",".join(ITEM_COLUMNS)

# Table names inside a data folder: <folder>/<name>.parquet
ORDERS_TABLE = "retail_orders"
ITEMS_TABLE = "order_items"
STATUS_UPDATES_TABLE = "order_status_updates"
FEED_LINES_TABLE = "order_feed_lines"
TRACKING_TABLE = "order_tracking"

# Statuses that mean an order was fulfilled.
FULFILLED_STATUSES = ("COMPLETE", "CLOSED")
# Every status word the shop uses, in its canonical spelling.
STATUS_WORDS = (
    "COMPLETE", "CLOSED", "PENDING_PAYMENT", "PENDING", "PROCESSING", "ON_HOLD",
    "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW",
)

# Exact result types of the money columns.
MONEY_SUM = "decimal(27,4)"
MONEY_CENTS = "decimal(26,2)"


def text_schema(names) -> T.StructType:
    """All-text schema with the given column names, as read from CSV."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
