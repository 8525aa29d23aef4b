"""Whitening of embeddings: uncorrelated components of variance one.

Copies of a vector would pull the covariance towards themselves, so equal
vectors are grouped first.  Each distinct vector enters the fit once, or as
often as it occurs if asked to.  Its values are centred, multiplied and whitened
once, however many rows share it, and joined back to them.

Sums are exact integers.  The driver sees one covariance matrix and its
eigenvectors, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.groups import dealt, joined_back, totals
from ledgerline.session import materialize

SCALE = 256
#: An eigenvalue below this part of the largest is rounding, not variance.
_FLAT = 1e-12
_MOST = 10**38  # what a decimal of Spark can hold


@dataclass
class Whitening:
    """What a fit found: ``components`` has a column for each component, divided by its deviation."""

    n: int
    sums: list[int]
    components: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def sound(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Each different ``x`` of the dealt rows with ``times``, the number of rows that have it."""
    return materialize(totals(rows, ["x"], times=(F.sum, F.lit(1).cast("long"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weights(batch: pa.RecordBatch, by_copies: bool) -> np.ndarray:
    return batch.column("times").to_numpy() if by_copies else np.ones(len(batch), np.int64)


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` in a type whose sums of products with numbers up to ``factor`` don't overflow."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    return x if largest * factor < 1 << 63 else x.astype(object)


def exact_sums(distinct: DataFrame, by_copies: bool) -> tuple[int, list[int]]:
    """The sum of weights and the weighted sum of each dimension, as whole numbers."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[int] = []
        for batch in batches:
            weights = _weights(batch, by_copies)
            own = (_exact(_matrix(batch.column("x")), int(weights.sum())) * weights[:, None]).sum(0)
            own = [int(weights.sum()), *map(int, own)]
            found = [a + b for a, b in zip(found, own, strict=True)] if found else own
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(range(len(found)), pa.int32()), "total": pa.array(found, pa.decimal128(38, 0))})

    added = distinct.select("x", "times").mapInArrow(add, "place int, total decimal(38,0)")
    n, *sums = [int(r.total) for r in added.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()] or [0]
    return n, sums


def covariance(distinct: DataFrame, column: str, mean: np.ndarray, n: int, by_copies: bool) -> np.ndarray:
    """The weighted covariance of an array column around ``mean``, with divisor ``n``.

    Each task multiplies its own centred vectors; the sums travel by matrix row.
    """
    schema = "place int, line binary"

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(column)) - mean
            total += (centred * _weights(batch, by_copies)[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(range(len(mean)), pa.int32()), "line": pa.array([line.tobytes() for line in total], pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, line in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                lines[place] = lines.get(place, 0) + np.frombuffer(line)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(lines, pa.int32()), "line": pa.array([line.tobytes() for line in lines.values()], pa.binary())})

    parts = distinct.select(column, "times").mapInArrow(multiply, schema)
    lines = parts.repartition("place").mapInArrow(add, schema).orderBy("place").collect()
    return np.stack([np.frombuffer(r.line) for r in lines]) / n


def fit(distinct: DataFrame, most: int, by_copies: bool = False) -> Whitening | None:
    """Up to ``most`` components of largest variance; None without vectors.

    Directions in which the vectors don't vary can't be whitened and give no
    component.
    """
    n, sums = exact_sums(distinct, by_copies)
    if not n:
        return None
    found = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))
    if not sums:
        return found
    matrix = covariance(distinct, "x", found.mean, n, by_copies)
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > max(values[-1] * _FLAT, 0)]
    found.components = vectors[:, order] / np.sqrt(values[order])
    found.explained = values[order] / np.trace(matrix)
    return found


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each vector the sum of (n * x - sum)**2 over the dimensions, exact; None beyond 38 digits."""
    sums_ = np.array(sums, object)
    x = _exact(x, max(map(abs, [*sums, int(np.abs(x.astype(float)).max(initial=0)), 1])) * (len(sums) or 1))
    sums_ = sums_ if x.dtype == object else sums_.astype(np.int64)
    squares, along = (x * x).sum(1).astype(object), (x * sums_).sum(1).astype(object)
    constant = sum(s * s for s in sums)
    exact = (n * n * squares - 2 * n * along + constant).tolist()
    return [value if value < _MOST else None for value in exact]


def whitened_once(distinct: DataFrame, model: Whitening) -> DataFrame:
    """The distinct vectors with ``whitened`` (a number for each component) and ``deviation``."""
    mean, width = model.mean, model.components.shape[1]
    schema = "x array<long>, times long, salts array<int>, whitened array<double>, deviation decimal(38,0)"

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            values = ((x - mean) @ model.components).ravel()
            ends = pa.array(np.arange(len(x) + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.ListArray.from_arrays(ends, pa.array(values, pa.float64())),
                pa.array(squared_deviations(x, model.n, model.sums), pa.decimal128(38, 0)),
            ], names=["x", "times", "salts", "whitened", "deviation"])

    return materialize(distinct.select("x", "times", "salts").mapInArrow(project, schema))


def identity_error(once: DataFrame, n: int, width: int, by_copies: bool = False) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    weight = F.col("times") if by_copies else F.lit(1)
    means = once.agg(*[F.sum(F.get("whitened", F.lit(i)) * weight) / n for i in range(width)]).first()
    found = covariance(once, "whitened", np.array(list(means)), n, by_copies)
    return float(np.abs(found - np.eye(width)).max())


def whiten(rows: DataFrame, vector: str, most: int = 4, by_copies: bool = False,
           scale: int = SCALE) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten the array column ``vector``; returns the rows, the fit and its ``identity_error``.

    Entries become whole numbers, floor(scale * entry), so that equal vectors
    are equal exactly.  The rows keep their columns and get ``whitened``, one
    number for each component, and ``deviation``, the exact sum over the
    dimensions of (n * x - sum)**2 (null beyond 38 digits); columns of these
    names are replaced.  Rows whose vector is null or holds a null or non-finite
    entry are left out.  Shorter vectors count as ending in zeros.  Repeated rows
    each give a row.  If all vectors are equal, ``whitened`` is empty.
    """
    kept = rows.select([c for c in rows.columns if c not in ("whitened", "deviation")])
    numbers = F.transform(F.col(vector), lambda v: v.cast("double"))
    x = F.transform(numbers, lambda v: F.floor(v * scale))
    kept = kept.where(sound(numbers))
    width = kept.agg(F.max(F.size(vector))).first()[0] or 0
    padded = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))
    kept = dealt(kept.select(F.struct("*").alias("row"), padded.alias("x")), F.monotonically_increasing_id())
    kept = materialize(kept)  # the salts must be the same for both readings
    distinct = distinct_vectors(kept)
    model = fit(distinct, most, by_copies)
    if model is None:
        empty = "array<double>", "decimal(38,0)"
        return kept.select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in zip(("whitened", "deviation"), empty, strict=True)]), None, 0.0
    once = whitened_once(distinct, model)
    components = model.components.shape[1]
    error = identity_error(once, model.n, components, by_copies) if components else 0.0
    return joined_back(kept, once.drop("times"), ["x"]).select("row.*", "whitened", "deviation"), model, error


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which distinct embeddings vary most."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    found, model, error = whiten(rows, "embedding")
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if model else F.array().cast("array<double>")
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))
