"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Nobody confirms that a text is harmless, so there are positive examples and
unlabelled ones, some of which are toxic too.  The risk of a classifier is
therefore estimated with the share of toxic documents (the class prior): the
unlabelled texts' cost of being called toxic, less the prior's part of it, and
never below zero, which keeps the fit from running after noise.

A document is the set of its words and word beginnings, and of those that it
repeats: a stem used once may be chance where the same stem in several words is
abuse.  Only features that occur among the toxic examples far more often than
elsewhere take part; they are found, and their weights fitted, by numpy on bounded
samples.  Scoring reads each document once, without a shuffle.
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
from ledgerline.llm.text import flat, in_blocks, lower_ascii, span_hashes
from ledgerline.session import spread_for_cpu

#: Confirmed toxic documents and unlabelled documents to learn from, at most.
TOXIC_DOCUMENTS = 3_000
UNLABELLED_DOCUMENTS = 6_000

#: Bytes of the word beginnings that count as features of their own.
BEGINNINGS = (4, 5, 6)
#: Places in a text from which a word or beginning counts as repeated.
REPEATED = 2
_TABLE_BITS = 22
_TABLE = 1 << _TABLE_BITS

_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("a") : ord("z") + 1] = True
_IN_WORD[0x80:] = True


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts' words and word beginnings, and the text of each."""
    data = lower_ascii(data)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    text = np.searchsorted(offsets, starts, "right") - 1
    found, of = [span_hashes(data, starts, ends)], [text]
    for n in BEGINNINGS:
        longer = ends - starts > n
        found.append(span_hashes(data, starts[longer], starts[longer] + n) + np.uint64(n))
        of.append(text[longer])
    return (np.concatenate(found) >> np.uint64(64 - _TABLE_BITS)).astype(np.uint32), np.concatenate(of)


def with_repeats(numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features; repeated ones come a second time, with ``_TABLE`` added to their number."""
    once, places = np.unique(text.astype(np.int64) << _TABLE_BITS | numbers, return_counts=True)
    often = once[places >= REPEATED]
    both = np.concatenate([once, often])
    return (both & (_TABLE - 1)) + np.repeat([0, _TABLE], [len(once), len(often)]), both >> _TABLE_BITS


@dataclass
class ToxicModel:
    """A weight for each chosen feature number, and the bias."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float


def _telling(toxic: list[np.ndarray], other: list[np.ndarray], least: float = 12.0) -> np.ndarray:
    """Features of at least 3 toxic examples whose excess there has this log likelihood ratio or more."""
    size = 2 * _TABLE
    a = np.bincount(np.concatenate(toxic), minlength=size)
    candidates = np.flatnonzero(a >= 3)
    a = a[candidates].astype(float)
    b = np.bincount(np.concatenate([np.zeros(0, np.uint32), *other]), minlength=size)[candidates].astype(float)
    p, q = a / len(toxic), b / max(len(other), 1)
    both = (a + b) / (len(toxic) + max(len(other), 1))

    def likelihood(k: np.ndarray, n: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return k * np.log(share) + (n - k) * np.log(1 - share)

    ratio = (likelihood(a, len(toxic), p) + likelihood(b, len(other), q)
             - likelihood(a, len(toxic), both) - likelihood(b, len(other), both))
    return candidates[(ratio >= least) & (p >= 3 * q)]


def risk(p: np.ndarray, positive: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """The non-negative risk of calling examples toxic with probabilities ``p``, and its slope in each one's log-odds.

    The sigmoid loss is 1 - p for a toxic example and p for a harmless one.  What
    harmless examples cost is the unlabelled ones' cost less the toxic share of it.
    """
    harmless = (p[~positive].mean() if not positive.all() else 0.0) - prior * p[positive].mean()
    push = np.where(positive, -prior / positive.sum(), 0.0)
    if harmless >= 0:
        push += np.where(positive, -prior / positive.sum(), 1 / max((~positive).sum(), 1))
    return prior * (1 - p[positive]).mean() + max(harmless, 0.0), push * p * (1 - p)


def fit_weights(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, steps: int = 400) -> ToxicModel:
    """Minimise the non-negative risk of positive and unlabelled examples by Adam.

    Examples are arrays of distinct feature numbers; ``prior`` is the share of
    toxic documents among the unlabelled.
    """
    numbers = _telling(toxic, other)
    examples = [*toxic, *other]
    of = np.repeat(np.arange(len(examples)), [len(x) for x in examples])
    every = np.concatenate(examples)
    at = np.searchsorted(numbers, every)
    known = at < len(numbers)
    known[known] = numbers[at[known]] == every[known]
    of, at = of[known], at[known]
    positive = np.arange(len(examples)) < len(toxic)
    theta, m, v = np.zeros(len(numbers) + 1), np.zeros(len(numbers) + 1), np.zeros(len(numbers) + 1)
    theta[:-1], theta[-1] = 1.0, -1.0
    for i in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(theta[-1] + np.bincount(of, theta[:-1][at], len(examples)), -40, 40)))
        _, push = risk(p, positive, prior)
        gradient = np.append(np.bincount(at, push[of], len(numbers)), push.sum()) + 1e-5 * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta -= 0.05 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return ToxicModel(numbers, theta[:-1], float(theta[-1]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_toxic: int = TOXIC_DOCUMENTS,
        most_unlabelled: int = UNLABELLED_DOCUMENTS) -> ToxicModel | None:
    """Learn from at most so many toxic and unlabelled documents; null without toxic ones.

    The unlabelled ones are drawn from all of ``docs``, whatever their labels, so
    that the share of toxic documents among them is the prior, which is the toxic
    share of ``labels``.  A toxic document may be drawn on both sides.
    """
    known = labelled(labels, label)
    prior = known.agg(F.avg("label")).first()[0]
    if not prior:
        return None
    toxic = some(known.where("label = 1"), most_toxic).select("doc_id", F.lit(1).alias("toxic"))
    every = docs.select("doc_id").where("doc_id is not null")
    chosen = toxic.unionByName(some(every, most_unlabelled).select("doc_id", F.lit(0).alias("toxic")))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                numbers, _ = with_repeats(*text_features(*flat(batch.column("text").slice(i, 1))))
                yield pa.RecordBatch.from_pydict({
                    "toxic": batch.column("toxic").slice(i, 1), "numbers": [numbers.astype(np.uint32).tobytes()]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        features, "toxic int, numbers binary").collect()
    rows = sorted((r.toxic, bytes(r.numbers)) for r in rows)
    examples = [[np.frombuffer(numbers, np.uint32) for toxic, numbers in rows if toxic == kind] for kind in (1, 0)]
    return fit_weights(*examples, prior) if examples[0] else None


def score(docs: DataFrame, model: ToxicModel | None) -> DataFrame:
    """The rows of ``docs`` with ``score``, from 0 (harmless) to 1 (toxic).

    An existing column ``score`` is replaced.  Null and empty texts get the
    score of a text without telling words; without a model all get 0.
    """
    rows = spread_for_cpu(docs.select([c for c in docs.columns if c != "score"]))
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])
    out = to_arrow_schema(schema)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, telling = np.zeros(2 * _TABLE, np.float32), np.zeros(_TABLE, bool)
        if model:
            weight[model.numbers] = model.weights
            telling[model.numbers % _TABLE] = True
        for batch in batches:
            for block in in_blocks(batch, "text"):
                found = np.zeros(len(block))
                if model:
                    numbers, of = text_features(*flat(block.column("text")))
                    known = telling[numbers]
                    numbers, of = with_repeats(numbers[known], of[known])
                    total = np.bincount(of, weight[numbers], len(block))
                    found = 1 / (1 + np.exp(-np.clip(total + model.bias, -40, 40)))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(found)], schema=out)

    return rows.mapInArrow(scored, schema)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learning labels from two of three folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    return score(docs, fit(docs.where(~held_out), labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
