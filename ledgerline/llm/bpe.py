"""Byte-level BPE: text to token ids and back, by ranked merges.

A text is first cut into words by the tokenizer's split pattern.  Most words
repeat, so each task merges the bytes of every distinct piece of text only once,
always the adjacent pair of lowest rank first, and the texts take over the
pieces' ids.  Nothing is shuffled, and a lost task repeats only its own rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.pieces import KnownPieces, cut_points, distinct_pieces, gathered
from ledgerline.llm.text import flat, in_blocks
from ledgerline.session import spread_for_cpu

#: How the vocabulary's makers cut text into words before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPLIT = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces and ranks of a vocabulary file: base64 piece, space, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merged_pieces(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of one word, its adjacent pairs queued by rank.

    The lowest-ranked adjacent pair merges first, the leftmost of equals.  The
    cost hardly grows faster than the word's length.
    """
    ends = list(range(1, len(word) + 1))  # by start; 0 once merged into the token before
    before = list(range(-1, len(word) - 1))
    waiting: list[tuple[int, int, int, int]] = []

    def queue(start: int) -> None:
        middle = ends[start]
        if middle < len(word):
            rank = ranks.get(word[start : ends[middle]])
            if rank is not None:
                heappush(waiting, (rank, start, middle, ends[middle]))

    for start in range(len(word) - 1):
        queue(start)
    while waiting:
        _, start, middle, end = heappop(waiting)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of both has been merged since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
        queue(start)
        if before[start] >= 0:
            queue(before[start])
    return [word[start:end] for start, end in enumerate(ends) if end]


def known_pieces(ranks: dict[bytes, int]) -> KnownPieces:
    """The ids of pieces of text, each distinct piece merged once."""

    def ids(word: bytes) -> list[int]:
        whole = ranks.get(word)
        return [ranks[token] for token in merged_pieces(word, ranks)] if whole is None else [whole]

    def tokenize(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [[i for word in _SPLIT.findall(piece.decode()) for i in ids(word.encode())] for piece in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())), lengths

    return KnownPieces(tokenize)


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of a numeric array as binary values."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


class _Decoder:
    """What ids stand for: the bytes of all pieces by rank, one after the other."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_rank = {rank: piece for piece, rank in ranks.items()}
        pieces = [by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of each run of ids."""
        sizes = self.lengths[ids]
        if not sizes.all():
            raise ValueError("a token id is not in the vocabulary")
        return _binaries(self.letters[gathered(self.starts[ids], sizes)], np.append(0, np.cumsum(sizes))[bounds])


def _encoded(batches: Iterable[pa.RecordBatch], schema: pa.Schema, ranks: dict[bytes, int],
             decoder: _Decoder | None) -> Iterator[pa.RecordBatch]:
    """Each row with its text's ids in place of the text."""
    pieces = known_pieces(ranks)
    for batch in batches:
        for block in in_blocks(batch, "text"):
            data, offsets = flat(block.column("text"))
            cuts = cut_points(data, offsets)
            tokens, ends = pieces.ids(data, offsets, cuts, *distinct_pieces(data, cuts))
            decoded = [decoder.texts(tokens, ends)] if decoder else []
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), _binaries(tokens, ends), pa.array(np.diff(ends)), *decoded], schema=schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep_text: bool = True,
           and_back: bool = False) -> DataFrame:
    """Token ids of every text, merged by ``ranks``, without special tokens.

    Returns the columns of ``docs``, the text only if asked for, with ``token_ids`` (the
    ids as little-endian unsigned 32-bit integers) and ``n_tokens``; with
    ``and_back`` also ``decoded``, the bytes that these ids stand for.  Columns of
    these names are replaced.  A null or empty text has no tokens; repeated
    rows each give a row.
    """
    gone = ["token_ids", "n_tokens", *(["decoded"] if and_back else []), *([] if keep_text else [text])]
    keep = F.struct(*[c for c in docs.columns if c not in gone])
    rows = spread_for_cpu(docs).select(keep.alias("row"), F.col(text).cast("string").alias("text"))
    decoded = [T.StructField("decoded", T.BinaryType())] if and_back else []
    done_type = T.StructType([
        rows.schema["row"], T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()), *decoded])
    decoder = _Decoder(ranks) if and_back else None
    done = _in_arrow(rows, lambda batches, out: _encoded(batches, out, ranks, decoder), done_type)
    return done.select("row.*", *done_type.names[1:])


def _in_arrow(df: DataFrame, function, schema: T.StructType) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    out = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: function(batches, out), schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that the ids in ``token_ids`` stand for, as column ``decoded``.

    A null id list gives null; ids outside the vocabulary are an error.
    """
    decoder = _Decoder(ranks)
    rows = tokens.select([c for c in tokens.columns if c != "decoded"])
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())])

    def joined(batches: Iterable[pa.RecordBatch], out: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "token_ids"):
                data, offsets = flat(block.column("token_ids"))
                found = decoder.texts(data.view(np.uint32), offsets // 4)
                found = pc.if_else(block.column("token_ids").is_valid(), found, pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*block.columns, found], schema=out)

    return _in_arrow(rows, joined, schema)


def run_encode_and_decode(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, ranks, keep_text=False, and_back=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
