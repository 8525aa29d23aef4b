"""Bounded samples of documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: checksum of its id's text, modulo ``folds``; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """One row ``doc_id``, ``label`` (0 or 1) for each labelled document; the mean decides repeated ids."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))


def some(rows: DataFrame, most: int, seed: int = 1) -> DataFrame:
    """At most ``most`` rows, chosen by a seeded hash of ``doc_id``, so reruns agree."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)
