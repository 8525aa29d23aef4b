"""Catalog-table jobs: create, fill, read by name, merge, replace rows.

The tables live in a named database.  Jobs create it when missing, under
the caller's location (on a cluster, a shared file system).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators.upsert import merged_rows
from ledgerline.plans.status import LoadRun, status_batches_upsert
from ledgerline.session import scratch_dir, unique_name
from ledgerline.sources import catalog, tables

DATABASE = "retail"

UPDATES_WIDE = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def order_status_rows(orders: DataFrame) -> DataFrame:
    """``(order_id, order_status)`` of every order row, repeats kept."""
    return orders.select(*schemas.STATUS_COLUMNS)


def status_changes(updates: DataFrame, batch_no: int) -> DataFrame:
    """``(order_id, order_status)`` of one load."""
    return updates.where(F.col("batch_no") == batch_no).select(*schemas.STATUS_COLUMNS)


def merge_into_table(spark: SparkSession, name: str, source: DataFrame,
                     keys: Sequence[str], update_columns: Sequence[str]) -> None:
    """``MERGE`` a source into a mutable table: update matches, insert the rest.

    A source with several rows for one target row is rejected before any
    write, leaving the table as it was; otherwise the merged rows are staged
    in a new version folder and the table is switched to it.
    """
    merged = merged_rows(spark.table(name), source, keys, update_columns)
    catalog.replace_rows(spark, name, merged)


def prepare_database(spark: SparkSession, database: str = DATABASE,
                     location: str | None = None) -> str:
    catalog.ensure_database(spark, database, location)
    return database


def table_upsert(spark: SparkSession, orders: DataFrame, updates: DataFrame,
                 batch_no: int = 1, database: str = DATABASE) -> str:
    """Create target and source tables, fill them, merge source into target.

    Returns the target's name; its rows are the merged rows.
    """
    target = f"{database}.{unique_name('order_status')}"
    source = f"{database}.{unique_name('status_changes')}"
    catalog.create_mutable_table(spark, target, schemas.STATUS_TABLE)
    catalog.create_parquet_table(spark, source, schemas.STATUS_TABLE)
    catalog.insert_rows(order_status_rows(orders), target)
    catalog.insert_rows(status_changes(updates, batch_no), source)
    merge_into_table(spark, target, spark.table(source), ["order_id"], ["order_status"])
    return target


def table_mutable(spark: SparkSession, orders: DataFrame, updates: DataFrame,
                  batch_no: int = 8, database: str = DATABASE) -> str:
    """Create and fill a status table, then replace its rows with a merge that read it."""
    name = f"{database}.{unique_name('order_status')}"
    catalog.create_mutable_table(spark, name, schemas.STATUS_TABLE)
    catalog.insert_rows(order_status_rows(orders), name)
    merge_into_table(spark, name, status_changes(updates, batch_no), ["order_id"],
                     ["order_status"])
    return name


def table_insert(spark: SparkSession, updates: DataFrame, split_batch: int = 12,
                 database: str = DATABASE) -> str:
    """Create an empty table and append the updates in two positional inserts.

    ``batch_no`` widens from int to bigint on insert.
    """
    name = f"{database}.{unique_name('status_updates')}"
    catalog.create_parquet_table(spark, name, UPDATES_WIDE)
    catalog.insert_rows(updates.where(F.col("batch_no") <= split_batch), name)
    catalog.insert_rows(updates.where(F.col("batch_no") > split_batch), name)
    return name


def scan_table(spark: SparkSession, updates: DataFrame, database: str = DATABASE) -> DataFrame:
    """Store the updates as a catalog table and read it back by name."""
    name = f"{database}.{unique_name('status_updates')}"
    catalog.create_parquet_table(spark, name, schemas.STATUS_UPDATES)
    catalog.insert_rows(updates, name)
    return spark.table(name)


# ------------------------------------------------ status table

_LAST_LOAD = "ledgerline.last_load"


def refresh_status_table(spark: SparkSession, name: str, orders: DataFrame, updates: DataFrame) -> LoadRun:
    """Make ``name`` the statuses of all order rows after every load of ``updates``.

    The table and ``<name>_rejected``, the changes of rejected loads, are created
    or have their rows replaced, each in one catalog update.  The table's
    properties name the last load.  Running it again, with more loads or the
    same, applies none twice, since it starts from the orders.
    """
    run = status_batches_upsert(orders, updates)
    rejected = run.rejected_rows if run.rejected_rows is not None else updates.where("false")
    for table, rows, schema in ((f"{name}_rejected", rejected, schemas.STATUS_UPDATES), (name, run.table, schemas.STATUS_TABLE)):
        if not spark.catalog.tableExists(table):
            catalog.create_mutable_table(spark, table, schema)
        catalog.replace_rows(spark, table, rows)
    spark.sql(f"ALTER TABLE {catalog.quote(name)} SET TBLPROPERTIES ('{_LAST_LOAD}' = '{run.last_load or 0}')")
    return run


def last_applied_load(spark: SparkSession, name: str) -> int:
    """The last load that a status table has taken in."""
    found = spark.sql(f"SHOW TBLPROPERTIES {catalog.quote(name)}").collect()
    return next((int(r["value"]) for r in found if r["key"] == _LAST_LOAD), 0)


def rejected_changes(spark: SparkSession, name: str) -> DataFrame:
    """The changes of every load that a status table has rejected."""
    return spark.table(f"{name}_rejected")


# ---------------------------------------------------------------- jobs

def _database(spark: SparkSession) -> str:
    return prepare_database(spark, DATABASE, scratch_dir(spark, "warehouse"))


def run_merge_upsert(spark: SparkSession, data_dir: str, batch_no: int = 8) -> DataFrame:
    target = order_status_rows(tables.orders(spark, data_dir))
    source = status_changes(tables.status_updates(spark, data_dir), batch_no)
    return merged_rows(target, source, ["order_id"], ["order_status"])


def run_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    name = table_upsert(spark, tables.orders(spark, data_dir),
                        tables.status_updates(spark, data_dir), database=_database(spark))
    return spark.table(name)


def run_table_mutable(spark: SparkSession, data_dir: str) -> DataFrame:
    name = table_mutable(spark, tables.orders(spark, data_dir),
                         tables.status_updates(spark, data_dir), database=_database(spark))
    return spark.table(name)


def run_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    name = table_insert(spark, tables.status_updates(spark, data_dir), database=_database(spark))
    return spark.table(name)


def run_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, tables.status_updates(spark, data_dir), database=_database(spark))


# ------------------------------------------------- reference SQL (DuckDB)

def _merge_sql(batch_no: int) -> str:
    return f"""
WITH t AS (SELECT order_id, order_status FROM retail_orders),
     s AS (SELECT order_id, order_status FROM order_status_updates WHERE batch_no = {batch_no})
SELECT t.order_id, CASE WHEN s.order_id IS NOT NULL THEN s.order_status ELSE t.order_status END
         AS order_status
FROM t LEFT JOIN s ON t.order_id = s.order_id
UNION ALL
SELECT s.order_id, s.order_status FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.order_id = s.order_id)
"""


MERGE_UPSERT_SQL = _merge_sql(8)
TABLE_MUTABLE_SQL = _merge_sql(8)
TABLE_UPSERT_SQL = _merge_sql(1)

TABLE_INSERT_SQL = """
SELECT update_id, CAST(batch_no AS BIGINT) AS batch_no, order_id, order_status, updated_at
FROM order_status_updates
"""

SCAN_TABLE_SQL = "SELECT * FROM order_status_updates"
