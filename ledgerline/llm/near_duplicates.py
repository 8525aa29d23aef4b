"""Near-duplicate documents: MinHash bands, exact confirmation, connected components.

Documents link if their sets of word shingles are similar enough.  Equal sets
link at once.  For the others, the smallest values of many universal hash
functions form a signature; documents that agree in one of its bands are
candidates.  Within a band each document is compared with one member only, its
hub, so a large group of copies costs one comparison each, not one for each
pair.  The hub is the member that shares bands with the most others, which in a
group of edited copies is the text closest to their original.  Signatures rule
out most wrong candidates, and full sets decide.  Links then merge into
components by large-star and small-star steps.

Two documents may link though neither links to a hub.  So bands that still hold
several components are searched again, pair by pair across components.  Bands
with many members are cut into cells of bounded size for that, and only the
links found leave a cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.matches import likely_matches
from ledgerline.llm.text import flat, in_blocks, lower_ascii, mix, run_hashes, span_hashes, words
from ledgerline.session import materialize, spread_for_cpu

#: A pair of similarity 0.8 misses all 40 bands of 6 values once in 200,000 times.
BANDS, BAND_VALUES = 40, 6
_HASHES = BANDS * BAND_VALUES
_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, _HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(12).integers(0, 1 << 32, _HASHES, dtype=np.uint32)

#: Signatures may fall short of the threshold by this much (five standard deviations).
MARGIN = 0.14
#: Members of a band beyond which it is compared in cells, and members of one side of a cell, about.
FULL_BAND, CELL = 12, 1_024


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``length`` words, as sorted 64-bit hashes.

    A text of fewer words has its whole sequence as its one shingle.
    """
    data = lower_ascii(data)
    starts, ends, bounds = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    runs = run_hashes(hashes, length)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = runs[a : b - length + 1] if b - a >= length else run_hashes(hashes[a:b], b - a) if b > a else runs[:0]
        sets.append(np.unique(own))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, (1 << 32) - 1, np.uint32)
    for i in range(0, len(low), 512):
        least = np.minimum(least, (np.multiply.outer(_FACTORS, low[i : i + 512]) + _SHIFTS[:, None]).min(1))
    return least


def digest(shingles: np.ndarray) -> bytes:
    """16 bytes that equal sets share."""
    return int(shingles.sum()).to_bytes(8, "big") + int(mix(shingles).sum()).to_bytes(8, "big")


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``n_shingles``, a digest of the set, band keys and a byte of each hash value."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for block in in_blocks(batch, "text"):
                sets = shingle_sets(*flat(block.column("text")), length)
                least = np.stack([signature(x) for x in sets])
                keys = mix(run_hashes(least.astype(np.uint64).ravel(), BAND_VALUES)[::BAND_VALUES].reshape(-1, BANDS) + band)
                yield pa.RecordBatch.from_pydict({
                    "id": block.column("id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": [digest(x) for x in sets],
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
                    "signature": [x.tobytes() for x in (least & np.uint32(255)).astype(np.uint8)]})

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>, signature binary")


def _alike(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Share of the signatures' values that agree, row by row."""
    left, right = (flat(x)[0].reshape(-1, _HASHES) for x in (a, b))
    return (left == right).mean(1)


def confirmed(pairs: DataFrame, signed: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets share ``percent`` of their union, or more."""
    own = signed.select("id", "signature")
    near = (pairs.join(own.toDF("a", "left"), "a").join(own.toDF("b", "right"), "b"))

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = _alike(batch.column("left"), batch.column("right")) >= percent / 100 - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    near = materialize(near.select("a", "b", "left", "right").mapInArrow(likely, "a long, b long"))
    paired = near.select(F.explode(F.array("a", "b")).alias("id"))
    texts = likely_matches(docs.select("id", "text"), paired, "id")
    both = near.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "left"):
                left = shingle_sets(*flat(block.column("left")), length)
                right = shingle_sets(*flat(block.column("right")), length)
                shared = np.array([len(np.intersect1d(x, y, True)) for x, y in zip(left, right, strict=True)])
                union = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - shared
                yield block.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    return both.mapInArrow(similar, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component``.

    Alternates large-star steps, which link an id's larger neighbours to its
    smallest one, with small-star steps, which do so for the smaller ones, until
    nothing changes.  ``links`` has columns ``a`` and ``b``.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = edges.join(least, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        edges = materialize(star(star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def _band_members(signed: DataFrame) -> DataFrame:
    return signed.select("id", F.explode("bands").alias("band"))


def hub_pairs(crowded: DataFrame) -> DataFrame:
    """Every member of a band beside the band's hub; ``crowded`` has ``id``, ``band`` and its members ``n``."""
    weights = crowded.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = crowded.join(weights, "id").groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("less"))).alias("hub"))
    pairs = crowded.join(hubs.select("band", (-F.col("hub.less")).alias("hub")), "band").where("id != hub")
    return pairs.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()


def across_components(crowded: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of different components that share a band, and the members of the bands too full for pairs."""
    members = crowded.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    members = materialize(members.join(mixed.select("band"), "band"))
    few = members.where(F.col("n") <= FULL_BAND).select("id", "component", "band")
    pairs = few.join(few.toDF("b", "to", "band"), "band").where("component < to").select(F.col("id").alias("a"), "b").distinct()
    return pairs, members.where(F.col("n") > FULL_BAND)


def linked_in_cells(full: DataFrame, signed: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different components within very full bands.

    Each band's members are dealt into parts; a cell compares two parts.  Pairs
    that met in an earlier band are left to that one, and components that a cell
    has linked count as one from then on.
    """
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "text"):
                own = shingle_sets(*flat(block.column("text")), length)
                yield pa.RecordBatch.from_pydict({"id": block.column("id"), "digest": [digest(x) for x in own],
                                                  "shingles": [x.tobytes() for x in own]})

    wanted = materialize(full.select("id").distinct())
    texts = likely_matches(docs.select("id", "text"), wanted, "id").join(wanted, "id", "left_semi").mapInArrow(
        sets, "id long, digest binary, shingles binary")
    own = likely_matches(signed.select("id", "digest", "bands", "signature"), wanted, "id")
    whole = own.join(texts.dropDuplicates(["id", "digest"]), ["id", "digest"])
    parts = F.ceil(F.col("n") / CELL).cast("int")
    dealt = full.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))
    cells = dealt.select("id", "component", "band", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    cells = cells.join(whole, "id").where(F.array_contains("bands", F.col("band")))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        ids, part, component = (column[c].to_numpy(zero_copy_only=False).copy() for c in ("id", "part", "component"))
        signs = flat(column["signature"])[0].reshape(-1, _HASHES)
        bands = column["bands"].flatten().to_numpy().reshape(-1, BANDS)
        earlier = bands[:, : int(np.argmax(bands[0] == key[0].as_py()))]
        data, offsets = flat(column["shingles"])
        own, size = np.split(data.view(np.uint64), offsets[1:-1] // 8), np.diff(offsets) // 8
        one_part = key[1].as_py() == key[2].as_py()
        links = []
        for x in range(len(ids) - 1):
            y = x + 1 + np.flatnonzero((component[x + 1 :] != component[x]) & (one_part | (part[x + 1 :] != part[x])))
            y = y[100 * np.minimum(size[y], size[x]) >= percent * np.maximum(size[y], size[x])]
            y = y[(signs[y] == signs[x]).mean(1) >= percent / 100 - MARGIN]
            y = y[~(earlier[y] == earlier[x]).any(1)]
            for other in y.tolist():
                if component[other] != component[x]:
                    shared = len(np.intersect1d(own[x], own[other], True))
                    if 100 * shared >= percent * (size[x] + size[other] - shared):
                        links.append((ids[x], ids[other]))
                        component[component == component[other]] = component[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return cells.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The component of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents link if ``percent`` or more of the union of their shingles of
    ``length`` words is common to both.  ``component_id`` is the smallest
    ``doc_id`` that links lead to; the document of that id is ``kept``.
    Documents without words link with nothing.  Rows that share a ``doc_id``
    count as one document with the links of all; one without an id can't be
    named, so it stays by itself, with a null ``component_id``, and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = materialize(signatures(spread_for_cpu(docs), length))
    linked = signed.where("id is not null and n_shingles > 0")

    # One document stands for all with the same set.
    first = materialize(linked.groupBy("digest").agg(F.min("id").alias("first")))
    same = materialize(linked.select("id", "digest").join(first, "digest").select("id", "first"))
    one = linked.join(same.where("id = first").select("id").distinct(), "id", "left_semi").dropDuplicates(["id", "digest"])
    one = materialize(one)

    members = _band_members(one)
    crowded = materialize(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    named = docs.where("id is not null")
    links = materialize(confirmed(hub_pairs(crowded), one, named, length, percent))
    found = components(links)
    pairs, full = across_components(crowded, found)
    more = materialize(confirmed(pairs, one, named, length, percent).unionByName(linked_in_cells(full, one, named, length, percent)))
    copies = same.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(more).unionByName(copies))

    component = F.coalesce("component", F.col("doc_id"))
    return signed.select(F.col("id").alias("doc_id"), "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 80)
