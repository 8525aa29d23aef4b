"""Remove passages that occur more than once in a corpus.

Every window of consecutive words has a minimiser: the smallest hash among its
short word runs.  Equal windows have equal minimisers, so neighbouring windows
with one minimiser travel together, as one string, to that minimiser's bucket,
where sorting finds all windows that occur twice.

A first pass counts minimisers.  Those that occur once can't repeat and stay at
home; the others are remembered in a bit table of fixed size, which may let a
few more travel but never loses one.  A minimiser shared by very many strings
(a passage that half the corpus quotes) would overload its bucket, so its windows
are counted one by one through Spark's partial aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.bpe import distinct_pieces
from ledgerline.llm.text import IS_SPACE, flat, in_blocks, mix, run_hashes, span_hashes, words
from ledgerline.session import materialize

WINDOW = 35
#: Words of the runs whose hashes are minimisers.
RUN = 6
#: Hot minimisers told to every task, the most frequent ones; 8 bytes each.
HOT_LISTED = 1_000_000
_TABLE_BITS = 26
#: Words that a bucket task sorts at once, in whole buckets.
_SORTED_WORDS = 1 << 20
#: Strings in a bucket beyond which its windows are counted one by one: more, at
#: about 50 words each, than one sort holds.
HOT_STRINGS = _SORTED_WORDS // 50


def minimisers(runs: np.ndarray, want: int) -> np.ndarray:
    """The smallest of each ``want`` neighbouring hashes."""
    least, have = runs, 1
    while 2 * have <= want:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    return np.minimum(least[: len(least) - (want - have)], least[want - have :]) if want > have else least


def super_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one minimiser.

    Returns each run's minimiser, text, first window and number of windows (by
    word numbers of the block), and in how many places the minimiser stands;
    then the block's word hashes, starts and ends and the texts' first words.
    """
    starts, ends, bounds = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(starts) < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none, hashes, starts, ends, bounds
    run = min(RUN, window)
    runs = run_hashes(hashes, run)
    least = minimisers(runs, window - run + 1)
    whole = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    new = np.ones(len(whole), bool)
    new[1:] = (least[whole[1:]] != least[whole[:-1]]) | (np.diff(whole) > 1) | (text[whole[1:]] != text[whole[:-1]])
    at = np.flatnonzero(new)
    first, count = whole[at], np.diff(np.append(at, len(whole)))
    # A window that begins with its minimiser passes it on to another place.
    passed = np.concatenate([[0], np.cumsum(runs[whole] == least[whole])])
    places = 1 + passed[at + count - 1] - passed[at] if len(at) else count
    return least[first], text[first], first, count, places, hashes, starts, ends, bounds


def repeated_windows(strings: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """String and first word of every window of words that occurs twice in the strings.

    Words become numbers, windows hashes; sorted neighbours of equal hash are
    then compared word by word.  ``strings`` hold words with one space between.
    """
    data = np.frombuffer(b" ".join(strings) + b" ", np.uint8)
    spaces = np.flatnonzero(data == 32)
    codes, _ = distinct_pieces(data, np.append(0, spaces[:-1] + 1))
    sizes = np.array([s.count(b" ") + 1 for s in strings])
    ends = np.cumsum(sizes)
    string = np.repeat(np.arange(len(strings)), sizes)
    starts = np.flatnonzero(string[: max(len(string) - window + 1, 0)] == string[window - 1 :])
    hashes = span_hashes(mix(codes.astype(np.uint64)), starts, starts + window)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = starts[order[same]], starts[order[same + 1]]
    equal = np.ones(len(a), bool)
    for i in range(window):
        equal &= codes[a + i] == codes[b + i]
    twice = np.zeros(len(codes), bool)
    twice[a[equal]] = twice[b[equal]] = True
    for h in np.unique(hashes[order[same[~equal]]]):  # different windows of one hash
        seen: dict[bytes, int] = {}
        for start in starts[hashes == h]:
            before = seen.setdefault(codes[start : start + window].tobytes(), start)
            if before != start:
                twice[[before, start]] = True
    found = np.flatnonzero(twice)
    return string[found], found - (ends - sizes)[string[found]]


def _passages(owner: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first word and end of the stretches that sorted windows cover."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + 1)
    at = np.flatnonzero(new)
    return owner[at], start[at], start[np.append(at[1:], len(owner)) - 1] + window if len(at) else start[at]


_PASSAGES = "doc_id long, key long, first int, end int"


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The stretches of words that repeated windows cover: ``doc_id``, ``key``, ``first``, ``end``.

    ``docs`` has ``doc_id``, ``key`` and ``text``.  Stretches may touch or overlap.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "text"):
                least, _, _, _, places, *_ = super_windows(*flat(block.column("text")), window)
                values, at = np.unique(least, return_inverse=True)
                n = np.bincount(at, places, len(values)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"least": values.view(np.int64), "n": n})

    often = docs.select("text").mapInArrow(count, "least long, n long").groupBy("least").agg(F.sum("n").alias("n")).where("n > 1")
    often = materialize(often)
    bit = F.col("least").bitwiseAND((1 << _TABLE_BITS) - 1)
    table = np.zeros(1 << (_TABLE_BITS - 6), np.int64)
    for place, bits in often.groupBy(F.shiftright(bit, 6).cast("int").alias("place")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(least & 63 as int))"))).toLocalIterator():
        table[place] = bits
    hot = often.where(F.col("n") > HOT_STRINGS).orderBy(F.desc("n"), "least").limit(HOT_LISTED).select("least").collect()
    hot = np.sort(np.array([r.least for r in hot], np.int64).view(np.uint64))

    def is_hot(least: np.ndarray) -> np.ndarray:
        return np.isin(least, hot) if len(hot) else np.zeros(len(least), bool)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "text"):
                data, offsets = flat(block.column("text"))
                least, text, first, n, _, _, starts, ends, bounds = super_windows(data, offsets, window)
                low = least & np.uint64((1 << _TABLE_BITS) - 1)
                bits = table[(low >> np.uint64(6)).astype(np.int64)].view(np.uint64)
                go = ((bits >> (low & np.uint64(63))) & np.uint64(1)).astype(bool) & ~is_hot(least)
                least, text, first, n = least[go], text[go], first[go], n[go]
                # One space between words: drop all separators but one, and make that a space.
                kept = ~IS_SPACE[data]
                kept[ends[ends < len(data)]] = True
                place = np.cumsum(kept) - kept
                plain = np.where(IS_SPACE[data], 32, data)[kept].astype(np.uint8).tobytes()
                begin, end = place[starts[first]].tolist(), (place[ends[first + n + window - 2] - 1] + 1).tolist()
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id").take(pa.array(text)), block.column("key").take(pa.array(text)),
                    pa.array((first - bounds[text]).astype(np.int32)), pa.array(least.view(np.int64)),
                    pa.array([plain[a:b] for a, b in zip(begin, end, strict=True)], pa.binary())],
                    names=["doc_id", "key", "first", "least", "words"])

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            string, start = repeated_windows(rows.column("words").to_pylist(), window)
            owner, first, end = _passages(string, start, window)
            place = rows.column("first").to_numpy()[owner]
            rows = rows.take(pa.array(owner)).combine_chunks()
            return pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").combine_chunks(), "key": rows.column("key").combine_chunks(),
                "first": (place + first).astype(np.int32), "end": (place + end).astype(np.int32)})

        held, size = [], 0
        for batch in batches:
            least = batch.column("least").to_numpy()
            begin = 0
            for edge in [*(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), None]:
                if held and begin == 0 and least[0] != held[-1].column("least")[-1].as_py() and size > 6 * _SORTED_WORDS:
                    yield found(pa.Table.from_batches(held))
                    held, size = [], 0
                if edge is None:
                    held.append(batch.slice(begin))
                    size += held[-1].column("words").nbytes
                elif size + batch.column("words").slice(begin, edge - begin).nbytes > 6 * _SORTED_WORDS:
                    held.append(batch.slice(begin, edge - begin))
                    yield found(pa.Table.from_batches(held))
                    held, size, begin = [], 0, edge
        if held:
            yield found(pa.Table.from_batches(held))

    packed = docs.mapInArrow(pack, "doc_id long, key long, first int, least long, words binary")
    cold = packed.repartition("least").sortWithinPartitions("least").mapInArrow(sort, _PASSAGES)
    if not len(hot):
        return cold

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "text"):
                least, text, first, n, _, hashes, _, _, bounds = super_windows(*flat(block.column("text")), window)
                go = is_hot(least)
                text, first, n = text[go], first[go], n[go]
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                one, two = span_hashes(hashes, at, at + window), span_hashes(mix(hashes + np.uint64(1)), at, at + window)
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id").take(pa.array(text)), block.column("key").take(pa.array(text)),
                    pa.array((at - bounds[text]).astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                    pa.array(text)], names=["doc_id", "key", "first", "one", "two", "text"])

    windows = docs.mapInArrow(single, "doc_id long, key long, first int, one long, two long, text long")
    twice = materialize(windows.groupBy("one", "two").count().where("count > 1"))
    listed = {(r.one, r.two) for r in twice.orderBy(F.desc("count"), "one", "two").limit(HOT_LISTED).collect()}

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in single(batches):
            one, two = batch.column("one").to_pylist(), batch.column("two").to_pylist()
            batch = batch.filter(pa.array([pair in listed for pair in zip(one, two, strict=True)], pa.bool_()))
            place = batch.select(["doc_id", "key"])
            start = batch.column("first").to_numpy()
            owner = np.cumsum(np.diff(batch.column("text").to_numpy(), prepend=-1) != 0)
            row, first, end = _passages(owner, start, window)
            at = np.searchsorted(owner, row) if len(row) else row
            yield pa.RecordBatch.from_arrays([*place.take(pa.array(at)).columns, pa.array(first), pa.array(end.astype(np.int32))],
                                             names=["doc_id", "key", "first", "end"])

    found = cold.unionByName(docs.mapInArrow(mark, _PASSAGES))
    if len(listed) < HOT_LISTED:
        return found
    return found.unionByName(windows.join(twice, ["one", "two"]).select(
        "doc_id", "key", "first", (F.col("first") + window).alias("end")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Leave out every word in a window of ``window`` words that occurs elsewhere too.

    All copies of a passage go, the first as well; windows are judged on the
    texts as given.  Returns the columns of ``docs`` with ``n_words``,
    ``n_removed`` and ``kept`` (the words left, one space between); columns of
    these names are replaced.  A null text has no words.  Rows that are equal in
    ``doc_id`` and text count as places of their own and lose the same words.
    """
    added = ["n_words", "n_removed", "kept"]
    docs = docs.select([c for c in docs.columns if c not in added])
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))
    found = repeated_passages(keyed.select("doc_id", "key", "text"), window)
    found = found.groupBy(F.col("doc_id").alias("its_id"), F.col("key").alias("its_key")).agg(
        F.array_sort(F.collect_set(F.struct("first", "end"))).alias("passages"))
    both = keyed.join(found, (F.col("key") == F.col("its_key")) & F.col("doc_id").eqNullSafe(F.col("its_id")), "left").select(
        "row", "text", F.col("passages.first").alias("first"), F.col("passages.end").alias("end"))
    schema = T.StructType([keyed.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])
    out = to_arrow_schema(schema)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, first, end in zip(*(batch.column(c) for c in ("text", "first", "end")), strict=True):
                own = (text.as_py() or "").encode().split()  # bytes split at the six separators only
                n_words.append(len(own))
                if first.is_valid:
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, first.values.to_numpy(), 1)
                    np.add.at(change, end.values.to_numpy(), -1)
                    own = [w for w, gone in zip(own, np.cumsum(change)[:-1].tolist(), strict=True) if not gone]
                n_removed.append(n_words[-1] - len(own))
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], schema=out)

    return both.mapInArrow(remove, schema).select("row.*", *added)


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that repeat."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
