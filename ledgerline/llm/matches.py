"""Which rows may find a match in a join, known before the join moves them.

Joining long texts with a few ids would send every text through the shuffle.  A
bitmap of the ids' hashes is small enough to go to every task, and tells rows
that can't match from those that may; only the latter need the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap for each key, so that one row in 16 without a match is taken for one that may have one.
KEY_BITS = 16
#: Most bits of all (32 MiB).  With more keys than fit, more rows go to the join; its result is the same.
MOST_BITS = 1 << 28


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows with ``may_match``, false only where no row of ``keys`` has the row's ``key``.

    ``keys`` is read twice, and its ``key`` must be of the rows' type.  A null key matches nothing.
    """
    size = min(max(KEY_BITS * keys.count(), 1), MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(size)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    bitmap = keys.where(F.col(key).isNotNull()).select(bucket, bit).repartition("bucket").groupBy("bucket").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return rows.select("*", bucket, bit).join(F.broadcast(bitmap), "bucket", "left").withColumn(
        "may_match", F.coalesce(found & F.col(key).isNotNull(), F.lit(False))).drop("bucket", "bit", "bits")


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others."""
    return marked(rows, keys, key).where("may_match").drop("may_match")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``.  ``rows`` is read twice, ``keys`` three times."""
    known = marked(rows, keys, key)
    rest = known.where("may_match").join(keys, key, "left_anti")
    return known.where("not may_match").unionByName(rest).drop("may_match")
