"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by looking only at neighbouring symbols: in a few
rounds of deterministic coin tossing every symbol compares itself with the one
before and keeps the place and value of the lowest bit that differs; phrases
begin where the small labels that remain peak.  A phrase's name is a hash of
its symbols, and the names are parsed again.  Where a passage stands does not
matter: but for its edges, equal passages get equal phrases on every level.

A fingerprint samples the names of the upper levels: in each of 64 classes of
names it keeps part of the smallest.  The share of classes in which two
fingerprints agree estimates how many phrases the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import BLOCK_BYTES, flat, mix, span_hashes

LEVELS = 3  # phrases of about 3, 10 and 30 bytes
_KEPT_FROM = 2
_CLASSES = 64
_EMPTY = 0xFFFF


def _coin_toss(symbols: np.ndarray) -> np.ndarray:
    """Small labels, different for neighbours, from symbols that differ from their neighbours."""
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    lowest = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1)).astype(np.uint8)
    return 2 * place + ((symbols & lowest) != 0)


def parse(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each sequence, and where each sequence's names begin.

    A run of one repeated symbol first becomes a single symbol.
    """
    if not len(symbols):
        return np.zeros(0, np.uint64), bounds
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[bounds[bounds < len(symbols)]] = True
    runs = np.flatnonzero(new)
    labels = _coin_toss(symbols[runs])
    labels = _coin_toss(_coin_toss(labels))
    bounds = np.searchsorted(runs, bounds)
    first = bounds[:-1][np.diff(bounds) > 0]
    peak = np.ones(len(runs), bool)
    peak[1:] = labels[1:] > labels[:-1]
    peak[:-1] &= labels[:-1] >= labels[1:]
    last = np.repeat(bounds[1:], np.diff(bounds)) - 1
    own_end = last[first]
    for near in (1, 2, 3):  # labels there depend on the text before
        peak[np.minimum(first + near, own_end)] = False
    peak[own_end] = False  # and this one on the text behind
    peak[first] = True
    starts = np.flatnonzero(peak)
    ends = np.append(runs, len(symbols))[np.append(starts[1:], len(runs))]
    return span_hashes(symbols, runs[starts], ends), np.searchsorted(starts, bounds)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 64 numbers for each text; a class without phrases has 65535."""
    names, bounds = data, offsets
    out = np.full((len(offsets) - 1, _CLASSES), (1 << 64) - 1, np.uint64)
    for level in range(1, LEVELS + 1):
        names, bounds = parse(names, bounds)
        if level >= _KEPT_FROM:
            drawn = mix(names + np.uint64(level))
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            place = text * _CLASSES + (drawn & np.uint64(_CLASSES - 1)).astype(np.int64)
            order = np.lexsort((drawn, place))
            place, drawn = place[order], drawn[order]
            least = np.flatnonzero(np.diff(place, prepend=-1))
            out.ravel()[place[least]] = np.minimum(out.ravel()[place[least]], drawn[least])
    empty = out == np.uint64((1 << 64) - 1)
    return np.where(empty, _EMPTY, (out >> np.uint64(20)) % np.uint64(_EMPTY)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the classes with phrases of either text in which both agree; 1 for two empty texts."""
    used = ((a != _EMPTY) | (b != _EMPTY)).sum(1)
    return np.where(used > 0, ((a == b) & (a != _EMPTY)).sum(1) / np.maximum(used, 1), 1.0)


def _printed(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def of_texts(texts: list[str]) -> np.ndarray:
    """The fingerprints of some texts."""
    return fingerprints(*flat(pa.array(texts, pa.large_string())))


def fingerprint(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``fingerprint``, 256 hex digits; null texts count as empty.

    An existing column ``fingerprint`` is replaced.
    """
    @pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        texts, out = texts.fillna("").tolist(), []
        for i in range(0, len(texts), 500):
            out += _printed(of_texts(texts[i : i + 500]))
        return pd.Series(out)

    return docs.withColumn("fingerprint", printed(F.col("text").cast("string")))


def with_next(docs: DataFrame) -> DataFrame:
    """Every document in order, in ranges that each end with the following document.

    Returns ``range``, ``lap`` (1 for the document that follows a range, 0 for
    its own), ``doc_id`` and ``text``, sorted so within partitions.  After the
    last document comes the first.  Documents without an id come first; those
    that share an id follow in order of their texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"))
    rows = rows.withColumn("about", F.col("at").cast("double"))  # near ids may be equal here, but never change places
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("about", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="about", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))
    begins = sorted((r.range, r.at) for r in rows.groupBy("range").agg(F.min("at").alias("at")).collect())
    before = spark.createDataFrame(
        [(at, begins[i - 1][0]) for i, (_, at) in enumerate(begins)], "at long, previous int")
    rows = rows.join(F.broadcast(before), "at", "left")
    places = F.array_compact(F.array(
        F.struct("range", F.lit(0).alias("lap")),
        F.when(F.col("previous").isNotNull(), F.struct(F.col("previous").alias("range"), F.lit(1).alias("lap")))))
    return (rows.select(F.inline(places), "at", "doc_id", "text").repartition("range")
            .sortWithinPartitions("range", "lap", "at", "text").select("range", "lap", "doc_id", "text"))


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and what they have in common.

    The edit replaces the second half of the text by as much of the beginning
    of the next document.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
        own, changed = of_texts(texts), of_texts(edited)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": _printed(own[:-1]), "edited_fingerprint": _printed(changed),
            "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:])})

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, now = [], [], 0, None
        for batch in batches:
            for place, lap, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != now:
                    ids, texts, held, now = [], [], 0, place
                elif not texts:
                    continue  # more documents with the following document's id
                texts.append(text)
                held += len(text)
                if lap or held > BLOCK_BYTES and len(texts) > 1:
                    yield compare(ids, texts)
                    texts, ids, held = ([], [], 0) if lap else ([text], [], len(text))
                if not lap:
                    ids.append(doc_id)

    return with_next(docs).mapInArrow(stream, schema)


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare both and the next document."""
    return compared_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
