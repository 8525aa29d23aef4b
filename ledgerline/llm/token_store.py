"""Token ids of a corpus in compressed files that many readers can decode at once.

Documents are put in order of ``doc_id`` and tokenized; whole documents gather
in blocks.  One table of token frequencies, counted over the entire corpus,
serves every block: a range asymmetric numeral system codes each block's ids in
interleaved lanes that numpy advances together.  A block carries what a reader
needs to start there: its place in the corpus, its documents and their lengths,
the lanes' states and a checksum.  So any block decodes alone.

A store is a folder with two Parquet tables, ``frequencies`` (token, frequency,
which add up to 2**20) and ``blocks``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.pieces import byte_level, cut_points, distinct_pieces
from ledgerline.llm.text import flat, in_blocks
from ledgerline.session import scratch_dir

#: Frequencies are scaled to this power of two; it bounds the vocabulary too.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

#: A block takes whole documents until it holds this many tokens.
BLOCK_TOKENS = 1 << 18
LANES = 512

TOKEN_BLOCKS = "part int, start long, doc_ids array<long>, lengths array<long>, tokens binary"
CODED_BLOCKS = (
    "start long, n_tokens long, doc_ids array<long>, lengths array<long>, states binary, stream binary, crc32 long"
)


def tokenized(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """Blocks of token ids in order of ``doc_id``; every document ends with ``end_id``.

    ``part`` numbers the ranges of ``doc_id``; ``start`` counts from the range's
    first token.  Null and empty texts have the end id only.  Documents without
    an id come first; documents that share an id follow in order of their texts.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, known = TaskContext.get().partitionId(), 0, byte_level(definition)
        doc_ids, lengths, tokens, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": [start],
                "doc_ids": pa.array([[i for x in doc_ids for i in x]], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "tokens": [np.concatenate(tokens).tobytes()]})

        for batch in batches:
            for block in in_blocks(batch, "text", 1 << 20):
                data, offsets = flat(block.column("text"))
                cuts = cut_points(data, offsets)
                ids, bounds = known.ids(data, offsets, cuts, *distinct_pieces(data, cuts))
                doc_ids.append(block.column("doc_id").to_pylist())
                lengths.append(np.diff(bounds) + 1)
                tokens.append(_narrow(np.insert(ids, bounds[1:], end_id)))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield row()
                    start += held
                    doc_ids, lengths, tokens, held = [], [], [], 0
        if held:
            yield row()

    return ordered.mapInArrow(blocks, TOKEN_BLOCKS)


def _narrow(ids: np.ndarray) -> np.ndarray:
    """Ids as 3 bytes each, which covers every vocabulary below 2**24."""
    return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])


def _wide(tokens: bytes) -> np.ndarray:
    narrow = np.frombuffer(tokens, np.uint8).reshape(-1, 3)
    out = np.zeros((len(narrow), 4), np.uint8)
    out[:, :3] = narrow
    return out.view("<u4").ravel()


def token_counts(blocks: DataFrame) -> DataFrame:
    """How often each token occurs in all blocks: ``token``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for tokens in batch.column("tokens"):
                new = np.bincount(_wide(tokens.as_py()), minlength=len(total))
                new[: len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    return blocks.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 in proportion to the counts, adding up to 2**SCALE_BITS."""
    total = 1 << SCALE_BITS
    if len(counts) > total:
        raise ValueError(f"more than {total} different tokens")
    out = np.maximum(1, np.floor(counts / counts.sum() * total)).astype(np.int64)
    order, over = np.argsort(-out, kind="stable"), int(out.sum()) - total
    if over < 0:
        out[order[0]] -= over
    for i in order:
        if over <= 0:
            break
        less = min(over, int(out[i]) - 1)
        out[i], over = out[i] - less, over - less
    return out


def encode_block(ids: np.ndarray, frequency: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' last states and the stream of 32-bit words of one block.

    ``frequency`` and ``before`` (the sum of all smaller tokens' frequencies) go
    by token.  Lane j codes the tokens j, j + LANES, ... from the last to the
    first, so that a reader gets them from the first to the last.
    """
    states, out = np.full(LANES, _LOW), []
    for begin in range((len(ids) - 1) // LANES * LANES if len(ids) else -1, -1, -LANES):
        row = ids[begin : begin + LANES]
        f, x = frequency[row], states[: len(row)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole, rest = np.divmod(x, f)
        states[: len(row)] = (whole << np.uint64(SCALE_BITS)) + rest + before[row]
    return states, np.concatenate([np.zeros(0, np.uint32), *out[::-1]])


def decode_block(states: np.ndarray, stream: np.ndarray, n: int, symbols: np.ndarray, frequency: np.ndarray,
                 before: np.ndarray) -> np.ndarray:
    """The ids that ``encode_block`` coded; ``symbols`` has the token of each slot."""
    states, ids, at = states.copy(), np.zeros(n, np.uint32), 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for begin in range(0, n, LANES):
        x = states[: min(LANES, n - begin)]
        slot = x & mask
        row = ids[begin : begin + LANES] = symbols[slot]
        x = frequency[row] * (x >> np.uint64(SCALE_BITS)) + slot - before[row]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
    return ids


def _tables(rows: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency and smaller tokens' sum by token, and the token of each slot."""
    tokens, scaled_to = np.array(rows, np.int64).reshape(-1, 2).T
    size = int(tokens.max()) + 1 if len(tokens) else 0
    frequency = np.zeros(size, np.uint64)
    frequency[tokens] = scaled_to
    before = np.cumsum(frequency) - frequency
    return frequency, before.astype(np.uint64), np.repeat(np.arange(size, dtype=np.uint32), frequency.astype(np.int64))


def write_store(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> None:
    """Tokenize ``docs`` and write a token store to the new folder ``folder``.

    What reaches the driver: a frequency for each token of the vocabulary and a
    total for each range of documents.
    """
    spark = docs.sparkSession
    scratch = scratch_dir(spark, "tokens")
    tokenized(docs, definition, end_id).write.option("compression", "zstd").parquet(scratch)
    blocks = spark.read.schema(TOKEN_BLOCKS).parquet(scratch)
    counted = sorted(map(tuple, token_counts(blocks).collect()))
    if counted:
        tokens, n = np.array(counted, np.int64).T
        counted = list(zip(tokens.tolist(), scaled(n).tolist(), strict=True))
    spark.createDataFrame(counted, "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    frequency, before, _ = _tables(counted)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
    parts, totals = np.array(sorted(map(tuple, sizes)), np.int64).reshape(-1, 2).T
    first = dict(zip(parts.tolist(), (np.cumsum(totals) - totals).tolist(), strict=True))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _wide(row.column("tokens")[0].as_py())
                states, stream = encode_block(ids, frequency, before)
                yield pa.RecordBatch.from_pydict({
                    "start": [first[row.column("part")[0].as_py()] + row.column("start")[0].as_py()], "n_tokens": [len(ids)],
                    "doc_ids": row.column("doc_ids"), "lengths": row.column("lengths"), "states": [states.tobytes()],
                    "stream": [stream.tobytes()], "crc32": [zlib.crc32(ids)]})

    blocks.mapInArrow(encode, CODED_BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` counts the tokens of all documents before; ``token_ids`` are
    little-endian unsigned 32-bit integers.  A block that doesn't match its
    checksum is an error.
    """
    tables = _tables(sorted(map(tuple, spark.read.parquet(f"{folder}/frequencies").collect())))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, before, symbols = tables
        for batch in batches:
            for start, n, doc_ids, lengths, states, stream, crc in zip(*batch.columns, strict=True):
                ids = decode_block(np.frombuffer(states.as_py(), np.uint64), np.frombuffer(stream.as_py(), np.uint32),
                                   n.as_py(), symbols, frequency, before)
                if zlib.crc32(ids) != crc.as_py():
                    raise ValueError(f"the block at token {start} is damaged")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = np.append(0, ends)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.values, "start": start.as_py() + starts[:-1], "n_tokens": lengths.values,
                    "token_ids": pa.Array.from_buffers(pa.binary(), len(ends), [
                        None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])})

    coded = spark.read.schema(CODED_BLOCKS).parquet(f"{folder}/blocks")
    return coded.mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")


def run_token_store(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' token ids to a store, then digest what it gives back."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    folder = scratch_dir(spark, "token-store")
    write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), definition, folder)
    return read_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
