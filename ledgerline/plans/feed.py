"""Validation of the raw CSV feeds of orders and order lines.

Each feed file arrives as text lines.  Every line gets one verdict:

* ``skipped``: blank, or exactly the feed's header line;
* ``valid``: splits into exactly the feed's fields, each of the right type,
  and becomes a typed row;
* ``quarantined``: anything else, kept with its file name, line number, text
  and the first rule it broke.

Lines are judged independently, so the work partitions freely by line;
no line ever meets another.  One trailing carriage return is dropped first;
double quotes enclose a field that may hold commas and are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import expressions as X
from ledgerline.session import spread_for_cpu
from ledgerline.sources import tables
from ledgerline.sources.writers import write_result

ORDERS_FEED = "orders/"
ITEMS_FEED = "order_items/"
VALID, QUARANTINED, SKIPPED = "valid", "quarantined", "skipped"


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failed check, or null when every check passes."""
    out = None
    for ok, reason in reversed(checks):
        out = F.when(~ok, F.lit(reason)) if out is None else F.when(~ok, F.lit(reason)).otherwise(out)
    return out


def _judge(lines: DataFrame, header: str, n_fields: int, typed, rules) -> DataFrame:
    text = X.drop_one_trailing_cr("line")
    staged = spread_for_cpu(lines).select(
        "file_name", "line_no", "line", text.alias("_text"),
    ).withColumn("_fields", X.csv_fields("_text"))
    f = [_field(F.col("_fields"), i) for i in range(n_fields)]
    typed_cols = typed(f)
    checks = [
        (F.col("_fields").isNotNull(), "unbalanced quotes"),
        (F.size("_fields") == n_fields, f"not {n_fields} fields"),
    ] + rules(f, typed_cols)
    failure = _first_failure(checks)
    skipped = (F.col("_text") == "") | (F.col("_text") == header)
    judged = F.struct(
        "file_name", "line_no", "line",
        F.when(skipped, F.lit(SKIPPED))
        .when(failure.isNull(), F.lit(VALID))
        .otherwise(F.lit(QUARANTINED)).alias("verdict"),
        F.when(~skipped, failure).alias("reason"),
        *[c.alias(name) for name, c in typed_cols.items()],
    )
    # The judged line leaves through a generator.  Spark does not push a
    # filter below a generator, so selecting valid or quarantined lines
    # filters the finished verdicts instead of re-running the parsing and
    # every check inside the filter.
    return staged.select(F.inline(F.array(judged)))


def _orders_typed(f):
    return {
        "order_id": X.strict_long(f[0]),
        "order_date": X.strict_datetime(f[1]),
        "order_product_id": X.strict_long(f[2]),
        "order_status": f[3],
    }


def _orders_rules(f, t):
    return [
        (t["order_id"].isNotNull(), "order_id is not a 64-bit integer"),
        (t["order_date"].isNotNull(), "order_date is not a yyyy-MM-dd HH:mm:ss date-time"),
        (f[2].isNull() | t["order_product_id"].isNotNull(),
         "order_product_id is not a 64-bit integer"),
    ]


def _items_typed(f):
    return {
        "order_item_id": X.strict_long(f[0]),
        "order_item_order_id": X.strict_long(f[1]),
        "order_item_product_id": X.strict_long(f[2]),
        "order_item_quantity": X.strict_int(f[3]),
        "order_item_subtotal": X.strict_money(f[4]),
        "order_item_product_price": X.strict_money(f[5]),
    }


def _items_rules(f, t):
    names = list(t)
    rules = [(t[names[0]].isNotNull(), f"{names[0]} is not a 64-bit integer")]
    kinds = ["a 64-bit integer", "a 64-bit integer", "a 32-bit integer",
             "a decimal(17,4)", "a decimal(17,4)"]
    for i, kind in zip(range(1, 6), kinds):
        rules.append((f[i].isNull() | t[names[i]].isNotNull(), f"{names[i]} is not {kind}"))
    return rules


def judge_orders_feed(lines: DataFrame) -> DataFrame:
    """Verdict and typed orders columns for every line of ``orders/`` files."""
    own = lines.where(F.col("file_name").startswith(ORDERS_FEED))
    return _judge(own, schemas.ORDERS_HEADER, 4, _orders_typed, _orders_rules)


def judge_items_feed(lines: DataFrame) -> DataFrame:
    """Verdict and typed order-line columns for every line of ``order_items/`` files."""
    own = lines.where(F.col("file_name").startswith(ITEMS_FEED))
    return _judge(own, schemas.ITEMS_HEADER, 6, _items_typed, _items_rules)


def valid_rows(judged: DataFrame, columns) -> DataFrame:
    return judged.where(F.col("verdict") == VALID).select("file_name", "line_no", *columns)


def quarantined_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("verdict") == QUARANTINED).select(
        "file_name", "line_no", "line", "reason"
    )


def stray_lines(lines: DataFrame) -> DataFrame:
    """Lines of files that belong to neither feed, for the quarantine."""
    name = F.coalesce(F.col("file_name"), F.lit(""))
    return lines.where(~name.startswith(ORDERS_FEED) & ~name.startswith(ITEMS_FEED)).select(
        "file_name", "line_no", "line", F.lit("file belongs to no feed").alias("reason")
    )


def feed_orders_validation(lines: DataFrame) -> DataFrame:
    """Valid orders feed records as typed rows, repeated lines each kept."""
    return valid_rows(judge_orders_feed(lines), schemas.ORDER_COLUMNS)


def feed_items_validation(lines: DataFrame) -> DataFrame:
    """Valid order-lines feed records as typed rows, repeated lines each kept."""
    return valid_rows(judge_items_feed(lines), schemas.ITEM_COLUMNS)


@dataclass(frozen=True)
class FeedCounts:
    valid: int
    quarantined: int
    skipped: int


def verdict_counts(judged: DataFrame) -> FeedCounts:
    """Number of valid, quarantined and skipped lines (one small aggregate)."""
    got = {r["verdict"]: r["n"] for r in judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("n")).collect()}
    return FeedCounts(got.get(VALID, 0), got.get(QUARANTINED, 0), got.get(SKIPPED, 0))


def load_feed(judged: DataFrame, columns, rows_path: str, quarantine_path: str,
              mode: str = "overwrite") -> FeedCounts:
    """Write valid rows and quarantined lines, and report the verdict counts.

    By default both outputs are replaced, so running the job again on the
    same feed gives the same tables rather than repeated rows.

    The judged lines are kept (memory, then disk) for the two writes and the
    count; a lost executor's share is recomputed from the source lines.
    """
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_result(valid_rows(judged, columns), rows_path, "parquet", mode=mode)
        write_result(quarantined_lines(judged), quarantine_path, "parquet", mode=mode)
        return verdict_counts(judged)
    finally:
        judged.unpersist()


# ---------------------------------------------------------------- jobs

def run_feed_orders_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_orders_validation(tables.feed_lines(spark, data_dir))


def run_feed_items_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_items_validation(tables.feed_lines(spark, data_dir))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Every feed line that failed validation or belongs to no feed, with its reason."""
    return quarantined_lines(judge_orders_feed(lines)).unionByName(
        quarantined_lines(judge_items_feed(lines))
    ).unionByName(stray_lines(lines))


def run_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quarantine(tables.feed_lines(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

# One CSV field: quoted (doubled quotes inside) or unquoted without commas.
_FIELD = """("(?:[^"]|"")*"|(?:[^,"][^,]*)?)"""

FEED_ORDERS_VALIDATION_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM order_feed_lines WHERE starts_with(file_name, 'orders/')
), s AS (
  SELECT file_name, line_no, t,
         list_transform(regexp_extract_all(t, '(?:^|,){_FIELD}', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"')
                                 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, ''))
           AS f
  FROM l
  WHERE t <> '' AND t <> 'order_id,order_date,order_product_id,order_status'
    AND regexp_full_match(t, '{_FIELD}(?:,{_FIELD})*')
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS order_id,
       CAST(f[2] AS TIMESTAMP) AS order_date, CAST(f[3] AS BIGINT) AS order_product_id,
       f[4] AS order_status
FROM s
WHERE len(f) = 4
  AND regexp_full_match(coalesce(f[1], ''), '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(coalesce(f[2], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL
  AND (f[3] IS NULL OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
"""

FEED_ITEMS_VALIDATION_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM order_feed_lines WHERE starts_with(file_name, 'order_items/')
), s AS (
  SELECT file_name, line_no, t,
         list_transform(regexp_extract_all(t, '(?:^|,){_FIELD}', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"')
                                 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, ''))
           AS f
  FROM l
  WHERE t <> ''
    AND t <> 'order_item_id,order_item_order_id,order_item_product_id,order_item_quantity,order_item_subtotal,order_item_product_price'
    AND regexp_full_match(t, '{_FIELD}(?:,{_FIELD})*')
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS order_item_id,
       CAST(f[2] AS BIGINT) AS order_item_order_id, CAST(f[3] AS BIGINT) AS order_item_product_id,
       CAST(f[4] AS INTEGER) AS order_item_quantity,
       CAST(f[5] AS DECIMAL(17,4)) AS order_item_subtotal,
       CAST(f[6] AS DECIMAL(17,4)) AS order_item_product_price
FROM s
WHERE len(f) = 6
  AND regexp_full_match(coalesce(f[1], ''), '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND (f[2] IS NULL OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL))
  AND (f[3] IS NULL OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
  AND (f[4] IS NULL OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
  AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[0-9]{{1,13}}(\\.[0-9]{{1,4}})?'))
  AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]{{1,13}}(\\.[0-9]{{1,4}})?'))
"""
