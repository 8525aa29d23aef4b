"""Exact top-k search by inner product with ball trees.

The vectors are dealt over shards; each shard's ball tree bounds, for a query,
the inner product with any vector of a ball: query times centre plus the
query's length times the radius.  A query visits balls from the highest bound
down and stops at the first bound below its k-th best score.  Each query first
searches one shard; the k-th score found there goes along to all others, so
most of their balls are never opened.

Queries and shards meet in blocks of bounded size, and only k rows for each
query leave a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Vectors of a shard and queries of a block, about.
SHARD_VECTORS = 8_192
QUERY_BLOCK = 4_096
_LEAF = 96
#: Below every score.
_NONE = -(2**63 - 1)


def ball_order(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: halves of halves, split along the line between two far vectors."""
    leaves, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= _LEAF:
            leaves.append(np.sort(rows))
            continue
        own = vectors[rows]
        one = own[np.argmax(((own - own[0]) ** 2).sum(1))]
        two = own[np.argmax(((own - one) ** 2).sum(1))]
        half = np.argpartition(own @ (two - one), len(rows) // 2)
        waiting += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
    return leaves


def products(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors too long for floats to hold them; those of ``same`` pairs don't count."""
    if np.where(same, 0, np.abs(queries) @ np.abs(vectors).T).max() > 2**63 * (1 - 1e-9):
        raise OverflowError("an inner product doesn't fit in 64 bits")
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of the k best vectors of each query, itself left out.

    All components are whole numbers held as floats.  ``floor`` has a score for
    each query that k vectors are known to reach; lower ones are left out.
    Equal scores go to smaller ids.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    leaves = ball_order(vectors)
    centres = np.stack([vectors[rows].mean(0) for rows in leaves])
    radii = np.array([np.sqrt(((vectors[rows] - c) ** 2).sum(1).max()) for rows, c in zip(leaves, centres, strict=True)])
    lengths = np.sqrt((queries**2).sum(1))
    bounds = queries @ centres.T + lengths[:, None] * radii
    bounds += 1e-9 * np.abs(bounds) + 1e-12 * lengths[:, None] * (np.sqrt((centres**2).sum(1)) + radii) + 1e-6  # for rounding
    short = lengths.max() * np.sqrt((vectors**2).sum(1).max()) < 2**52  # floats hold all sums exactly
    by_bound = np.argsort(-bounds, axis=1)
    best = np.full((len(queries), k), _NONE)
    rows_of = np.full((len(queries), k), len(ids))
    kth = floor.copy()
    open_ = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = by_bound[open_, step]
        alive = bounds[open_, leaf] >= kth[open_]
        open_, leaf = open_[alive], leaf[alive]
        if not len(open_):
            break
        scores = np.full((len(open_), _LEAF), _NONE)
        rows = np.full((len(open_), _LEAF), len(ids))
        grouped = np.argsort(leaf, kind="stable")
        for some in np.split(grouped, np.flatnonzero(np.diff(leaf[grouped])) + 1):
            own = leaves[leaf[some[0]]]
            asking = open_[some]
            scores[some, : len(own)] = queries[asking] @ vectors[own].T if short else products(
                queries[asking], vectors[own], ids[own] == query_ids[asking][:, None])
            rows[some, : len(own)] = own
        scores[ids[np.minimum(rows, len(ids) - 1)] == query_ids[open_][:, None]] = _NONE
        scores = np.hstack([best[open_], scores])
        rows = np.hstack([rows_of[open_], rows])
        top = np.lexsort((rows, -scores), axis=1)[:, :k]
        best[open_] = np.take_along_axis(scores, top, 1)
        rows_of[open_] = np.take_along_axis(rows, top, 1)
        kth[open_] = np.maximum(kth[open_], best[open_, -1])
    query, place = np.nonzero((best > _NONE) & (best >= floor[:, None]))
    return query, ids[rows_of[query, place]], best[query, place]


def whole_vectors(df: DataFrame, vec_id: str, embedding: str, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component as floor(scale * component).

    Rows without an id, with a null or empty vector or a null or non-finite
    component are left out.
    """
    x = F.transform(F.col(embedding), lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return df.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & F.coalesce(sound, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors of highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs come from ``whole_vectors`` and hold vectors of one length; a
    query whose id is among the vectors doesn't find itself.  Rows that repeat
    an id and a vector count once.  A query finds all vectors if there are fewer.
    Scores are exact; one that doesn't fit in 64 bits raises an error.
    """
    vectors = vectors.dropDuplicates()
    queries = queries.dropDuplicates().toDF("vec_id", "vector")  # columns of their own, though the rows may be the same
    n_vectors, n_queries = vectors.count(), queries.count()
    shards, blocks = -(-n_vectors // SHARD_VECTORS) or 1, -(-n_queries // QUERY_BLOCK) or 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("first", F.pmod(F.col("block"), F.lit(shards)))

    def met(asked: DataFrame, dealt: DataFrame) -> DataFrame:
        def join(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                found = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
                return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": found[1], "score": pa.array([], pa.int64())})
            width = len(left.column("vector")[0])
            query_ids = left.column("vec_id").to_numpy()
            query, ids, scores = search(_matrix(left, width), query_ids, _matrix(right, width),
                                        right.column("vec_id").to_numpy(), k, left.column("floor").to_numpy())
            return pa.table({"query_id": query_ids[query], "vec_id": ids, "score": scores})

        return asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(
            join, "query_id long, vec_id long, score long")

    def spread(which) -> DataFrame:
        return dealt.withColumn("block", F.explode(F.filter(
            F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: which(F.pmod(b, F.lit(shards)), F.col("shard")))))

    none = F.lit(_NONE)
    near = materialize(met(asked.select(F.col("first").alias("shard"), "block", "vec_id", "vector", none.alias("floor")),
               spread(lambda first, shard: first == shard)))
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
    known = asked.join(floors, "vec_id", "left")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != F.col("first"))
    far = met(known.select(F.explode(others).alias("shard"), "block", "vec_id", "vector",
                           F.when(F.col("n") >= k, F.col("least")).otherwise(none).alias("floor")),
              spread(lambda first, shard: first != shard))
    found = near.unionByName(far).groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("top"))
    return found.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.less")).alias("score"))


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
