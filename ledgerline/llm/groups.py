"""Totals of groups of rows, joined back to the rows however many a group has.

A single group may hold a third of all rows.  Its rows are dealt over ``salt``
numbers by a hash; totals are made for each salt first, and on the way back a
group's values go to exactly the salts that have rows of it.  So neither step
brings a group's rows to one task, and nothing needs to know which groups are
large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, *by: Column) -> DataFrame:
    """The rows with ``salt``, a number below the count of shuffle partitions, from a hash of ``by``."""
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*by), F.lit(salts)).cast("int"))


def totals(rows: DataFrame, key: list[str], **functions: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """One row for each group of dealt rows: ``key``, the totals, and ``salts`` for the way back.

    ``functions`` gives a total's function and column; applied to its own
    results the function must give the whole group's, as sum, min and max do.
    """
    own = [f(column).alias(name) for name, (f, column) in functions.items()]
    for_salts = rows.groupBy(*key, "salt").agg(*own) if own else rows.select(*key, "salt").distinct()
    return for_salts.groupBy(*key).agg(
        *[f(F.col(name)).alias(name) for name, (f, _) in functions.items()], F.collect_list("salt").alias("salts"))


def joined_back(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """The dealt rows with their group's columns; key columns must not be null."""
    return rows.join(groups.withColumn("salt", F.explode("salts")).drop("salts"), [*key, "salt"]).drop("salt")
