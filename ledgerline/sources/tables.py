"""Load the retail tables from a folder holding ``<name>.parquet`` files.

Reads are lazy: Spark prunes unread columns and pushes filters into the
Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ORDERS_TABLE)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ITEMS_TABLE)


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.STATUS_UPDATES_TABLE)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.FEED_LINES_TABLE)


def tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.TRACKING_TABLE)
