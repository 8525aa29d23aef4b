"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own shape, the shapes of the lines
beside it and their states.  Labels exist for documents only: at first a
document's label holds for all its lines; then lines of bad documents that look
good to the model are relabelled, and it is fitted once more.  A document's
quality is the mean probability of its lines to be good, weighted by length.

The model is a few hundred weights, fitted by numpy on a bounded sample of
labelled documents.  Scoring goes over each document once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.samples import fold_of, labelled, some
from ledgerline.llm.text import flat, in_blocks, mix, span_hashes, words
from ledgerline.session import spread_for_cpu

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000

_EDGES = np.array([0.001, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_BINS = len(_EDGES) + 1
_KINDS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "stop": ".,;:?'\"()-", "mark": "!",
          "bar": "|", "symbol": "#$%&*+/<=>@[\\]^_`{}~"}
_SHAPES = len(_KINDS) + 5  # and spaces, repeats, word length, length, copies
_OUTSIDE = _SHAPES * _BINS  # the place of a missing neighbour


def line_shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape numbers of each line that has words, its bytes, and where each text's lines begin."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    word_starts, word_ends, _ = words(data, offsets)
    first = np.searchsorted(word_starts, np.append(starts, len(data)))
    kept = np.diff(first) > 0
    starts, ends, n_words, first = starts[kept], ends[kept], np.diff(first)[kept], first[:-1][kept]
    size = (ends - starts).astype(float)
    shapes = []

    def share(flags: np.ndarray, of: np.ndarray) -> None:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        shapes.append((total[ends] - total[starts]) / of)

    for letters in _KINDS.values():
        table = np.zeros(256, bool)
        table[list(letters.encode())] = True
        share(table[data], size)
    share(data == 32, size)
    hashes = span_hashes(data, word_starts, word_ends)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1)
    shapes.append((same[first + n_words] - same[first + 1]) / n_words)
    shapes.append(size / n_words / 20)
    shapes.append(np.log2(size) / 16)
    text = np.searchsorted(offsets, starts, "right") - 1
    _, number, count = np.unique(mix(span_hashes(data, starts, ends) + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    shapes.append((count[number] > 1).astype(float))
    binned = np.searchsorted(_EDGES, np.array(shapes).T, "right") + np.arange(_SHAPES) * _BINS
    return binned.astype(np.int16), size, np.searchsorted(starts, offsets)


def with_neighbours(shapes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Feature numbers of each line: its own shapes, those of the line before and of the line after."""
    before, after = np.roll(shapes, 1, 0), np.roll(shapes, -1, 0)
    begun = np.diff(bounds) > 0
    before[bounds[:-1][begun]] = after[bounds[1:][begun] - 1] = _OUTSIDE
    return np.hstack([shapes, before + _OUTSIDE + 1, after + 2 * (_OUTSIDE + 1)]).astype(np.int32)


@dataclass
class LineModel:
    """Log weights for "good" of each feature and of each pair of neighbouring states; document calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of each pair of states.

    Forward and backward sums for all texts together, a line of each at a time.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, active = bounds[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    emit = np.exp(np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)], 1))
    step, forward, backward = np.exp(moves), np.zeros_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = emit[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        now = (backward[at + 1] * emit[at + 1]) @ step.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), bool)
    inner[bounds[:-1][sizes > 0]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (backward[at] * emit[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit_lines(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 120, decay: float = 1e-4) -> LineModel:
    """Maximum likelihood by Adam for lines labelled ``good`` (0 or 1)."""
    size, n = 3 * (_OUTSIDE + 1), len(features)
    inner = np.ones(n, bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * good[at - 1].astype(int) + good[at].astype(int), minlength=4)[:4]
    theta, m, v = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for i in range(1, steps + 1):
        chance, pairs = marginals(theta[features].sum(1), bounds, theta[size:].reshape(2, 2))
        off = np.repeat(good - chance, features.shape[1])
        slope = np.concatenate([np.bincount(features.ravel(), off, size), seen - pairs.ravel()]) / n - decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-9)
    return LineModel(theta[:size], theta[size:].reshape(2, 2))


def document_quality(model: LineModel, features: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of each text's lines to be good; 0.5 without words."""
    chance, _ = marginals(model.weights[features].sum(1), bounds, model.moves)
    weight = np.concatenate([[0], np.cumsum(size)])[bounds]
    total = np.concatenate([[0], np.cumsum(size * chance)])[bounds]
    weight, total = np.diff(weight), np.diff(total)
    return np.where(weight > 0, total / np.maximum(weight, 1), 0.5)


def _calibrated(model: LineModel, quality: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * quality + model.shift, -40, 40)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Fit the model on at most ``most`` labelled documents; null without labels."""
    chosen = some(labelled(labels, label), most)

    def shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                binned, size, _ = line_shapes(*flat(batch.column("text").slice(i, 1)))
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column("label").slice(i, 1), "shapes": [binned.tobytes()], "size": [size.tobytes()]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(
        shapes, "label int, shapes binary, size binary").collect()
    rows = sorted((bytes(r.shapes), bytes(r.size), r.label) for r in rows if r.size)
    if not rows:
        return None
    size = np.frombuffer(b"".join(r[1] for r in rows), float)
    bounds = np.concatenate([[0], np.cumsum([len(r[1]) // 8 for r in rows])])
    features = with_neighbours(np.frombuffer(b"".join(r[0] for r in rows), np.int16).reshape(-1, _SHAPES), bounds)
    wanted = np.array([r[2] for r in rows], float)
    good = np.repeat(wanted, np.diff(bounds))
    model = fit_lines(features, bounds, good)
    chance, _ = marginals(model.weights[features].sum(1), bounds, model.moves)
    worst = np.minimum.reduceat(chance, bounds[:-1])
    relabelled = np.where(good == 1, 1.0, (chance > 0.5) & (chance > np.repeat(worst, np.diff(bounds))))
    model = fit_lines(features, bounds, relabelled)
    quality = document_quality(model, features, size, bounds)
    for _ in range(400):  # logistic calibration by Newton steps
        p = _calibrated(model, quality)
        x = np.stack([quality, np.ones_like(quality)])
        curve = (x * (p * (1 - p) + 1e-4)) @ x.T + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x @ (wanted - p) - 1e-3 * np.array([model.slope, model.shift]))
        model.slope, model.shift = model.slope + float(np.clip(move[0], -2, 2)), model.shift + float(np.clip(move[1], -2, 2))
        if np.abs(move).max() < 1e-6:
            break
    return model


def score(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The rows of ``docs`` with ``score``, the probability (0 to 1) of being good.

    An existing column ``score`` is replaced.  Null, empty and blank texts get
    the score of a document that is half good; without a model all get 0.5.
    """
    rows = spread_for_cpu(docs.select([c for c in docs.columns if c != "score"]))
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterable[pa.RecordBatch], out: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "text"):
                found = np.full(len(block), 0.5)
                if model:
                    shapes, size, bounds = line_shapes(*flat(block.column("text")))
                    found = _calibrated(model, document_quality(model, with_neighbours(shapes, bounds), size, bounds))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(found)], schema=out)

    out = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: scored(batches, out), schema)


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning labels from four of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    return score(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
