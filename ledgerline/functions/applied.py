"""The scalar functions applied to whole retail tables, one column each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.sources import tables


def run_fn_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status upper-cased by the Unicode rules, locale-independent."""
    o = tables.orders(spark, data_dir)
    return o.select("order_id", F.upper("order_status").alias("status_upper"))


def run_fn_initcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status with each space-separated word capitalised and the rest lower-cased."""
    o = tables.orders(spark, data_dir)
    return o.select("order_id", X.title_case("order_status").alias("status_title"))


def run_fn_substring(spark: SparkSession, data_dir: str, position: int = 1,
                     length: int = 10) -> DataFrame:
    """A 1-based slice of the status, counted in characters, not bytes."""
    o = tables.orders(spark, data_dir)
    return o.select("order_id", F.substring("order_status", position, length).alias("status_head"))


def run_fn_round(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Unit price rounded half away from zero, exactly."""
    i = tables.items(spark, data_dir)
    return i.select("order_item_id", X.to_cents("order_item_product_price", scale).alias("price_cents"))


def run_fn_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantity x unit price."""
    i = tables.items(spark, data_dir)
    return i.select(
        "order_item_id",
        X.line_amount("order_item_quantity", "order_item_product_price").alias("line_amount"),
    )


def run_fn_current_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each order was placed before today's midnight (session time zone)."""
    o = tables.orders(spark, data_dir)
    return o.select("order_id", X.is_before_today("order_date").alias("is_past"))


def run_fn_date_sub(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """The order's calendar day minus whole days, as a date."""
    o = tables.orders(spark, data_dir)
    return o.select("order_id", X.day_before("order_date", days).alias("day_before"))


def casts_of_feed_lines(lines: DataFrame) -> DataFrame:
    """Type conversions over raw orders feed lines.

    ``id_text`` is the text before the first comma and ``order_id`` that text
    as a 64-bit integer (surrounding white space ignored, null when not a
    whole number in range); ``line_no_int`` narrows the line number to int
    and widens it back; ``when_text`` turns the second field into a
    timestamp when it is a real ``yyyy-MM-dd HH:mm:ss`` date-time, then into
    its calendar date, back into a timestamp at midnight, and into text.
    """
    line = F.col("line")
    id_text = F.substring_index(line, ",", 1)
    second = F.try_element_at(F.split(line, ","), F.lit(2))
    midnight = F.to_date(X.strict_datetime(second)).cast("timestamp_ntz")
    return lines.select(
        "file_name", "line_no",
        id_text.alias("id_text"),
        X.lenient_long(id_text).alias("order_id"),
        F.col("line_no").cast("int").cast("bigint").alias("line_no_int"),
        F.date_format(midnight, X.DATETIME_TEXT).alias("when_text"),
    )


def run_fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.feed_lines(spark, data_dir).where(F.col("file_name").startswith("orders/"))
    return casts_of_feed_lines(lines)


# ------------------------------------------------- reference SQL (DuckDB)

# Unicode full upper-case mappings that expand one character into several:
# the Latin ligatures U+FB00..U+FB06 and the sharp s.
FN_UPPER_SQL = """
SELECT order_id,
       upper(replace(replace(replace(replace(replace(replace(replace(replace(order_status,
         'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST'),
         'ß', 'SS')) AS status_upper
FROM retail_orders
"""

# Title case of a word's first character; the Latin ligatures and the sharp
# s expand to a capital followed by small letters.
FN_INITCAP_SQL = """
SELECT order_id,
       array_to_string(list_transform(string_split(lower(order_status), ' '),
         lambda w: CASE w[1:1] WHEN 'ﬀ' THEN 'Ff' WHEN 'ﬁ' THEN 'Fi' WHEN 'ﬂ' THEN 'Fl'
                                WHEN 'ﬃ' THEN 'Ffi' WHEN 'ﬄ' THEN 'Ffl' WHEN 'ﬅ' THEN 'St'
                                WHEN 'ﬆ' THEN 'St' WHEN 'ß' THEN 'Ss'
                                ELSE upper(w[1:1]) END || w[2:]), ' ') AS status_title
FROM retail_orders
"""

FN_SUBSTRING_SQL = "SELECT order_id, substring(order_status, 1, 10) AS status_head FROM retail_orders"

FN_ROUND_SQL = """
SELECT order_item_id, CAST(round(order_item_product_price, 2) AS DECIMAL(16,2)) AS price_cents
FROM order_items
"""

FN_MULTIPLY_SQL = """
SELECT order_item_id,
       CAST(order_item_quantity * order_item_product_price AS DECIMAL(28,4)) AS line_amount
FROM order_items
"""

FN_CURRENT_DATE_SQL = """
SELECT order_id, order_date < CAST(current_date AS TIMESTAMP) AS is_past FROM retail_orders
"""

FN_DATE_SUB_SQL = """
SELECT order_id, CAST(order_date AS DATE) - 1 AS day_before FROM retail_orders
"""

FN_CAST_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         split_part(line, ',', 1) AS id_text,
         CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS second
  FROM order_feed_lines WHERE starts_with(file_name, 'orders/')
)
SELECT file_name, line_no, id_text,
       CASE WHEN regexp_full_match(trim(id_text, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(id_text, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END
         AS order_id,
       CAST(CAST(line_no AS INTEGER) AS BIGINT) AS line_no_int,
       CASE WHEN regexp_full_match(second, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN strftime(CAST(CAST(TRY_CAST(second AS TIMESTAMP) AS DATE) AS TIMESTAMP),
                          '%Y-%m-%d %H:%M:%S') END AS when_text
FROM l
"""
