"""Where two tokenizers cut the same text alike, and which of their tokens belong together.

Both token sequences of every document are merged in lockstep: one vector of
pointers, an A and a B token for each document of the batch, moves on at once.
At each step the token that ends first is passed; where both end together, they
are linked and the text is cut into a new group.  Finished documents leave the
vector.  A long document takes several places in it, each from one safe cut
to another, so a single one doesn't hold up the rest.

Linked tokens end together, so the shorter one is how the longer one ends.  A
pair is therefore known by the longer token and the shorter one's length, and
there are no more pairs than both vocabularies have bytes.  That bounds the
table of pair counts, which goes to the driver and to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.pieces import KnownPieces, byte_level, distinct_pieces, gathered, spaced_cut_points
from ledgerline.llm.text import flat, in_blocks
from ledgerline.session import scratch_dir, spread_for_cpu

#: Bytes of text that one place of the state vector covers, about.
LANE_BYTES = 1 << 11
#: Bytes of text aligned at once; a longer document is aligned on its own.
ALIGNED_BYTES = 1 << 19


@dataclass
class Vocabulary:
    """The bytes of all tokens, one after the other; token i has ``letters[starts[i] : starts[i] + sizes[i]]``."""

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def tokens(self) -> list[bytes]:
        whole = self.letters.tobytes()
        return [whole[s : s + n] for s, n in zip(self.starts.tolist(), self.sizes.tolist(), strict=True)]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of some tokens, one after the other."""
        return self.letters[gathered(self.starts[ids], self.sizes[ids])]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def byte_level_vocabulary(definition: str) -> Vocabulary:
    """The tokens of a byte-level BPE of the tokenizers library; special tokens have no bytes."""
    letters = _byte_letters()
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
    return Vocabulary.of(tokens)


def sentence_piece_vocabulary(model: bytes) -> Vocabulary:
    """The tokens of a sentencepiece model, U+2581 as space and byte tokens as bytes; control tokens have none."""
    processor = SentencePieceProcessor(model_proto=model)
    tokens = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            tokens.append(bytes([int(piece[3:5], 16)]))
        else:
            tokens.append(b"" if processor.is_control(i) else piece.replace("▁", " ").encode())
    return Vocabulary.of(tokens)


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> KnownPieces:
    """The pieces that this worker has tokenized with a sentencepiece model.

    The model adds a space in front.  A line break before each piece keeps that
    apart from it; no token goes across one.
    """
    processor = SentencePieceProcessor(model_proto=model)
    lead = len(processor.encode("\n"))

    def tokenize(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = processor.encode(["\n" + p.decode() for p in pieces], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) - lead
        return np.fromiter((i for x in found for i in x[lead:]), np.uint32, int(lengths.sum())), lengths

    return KnownPieces(tokenize)


def merged_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The A and B tokens that end together, in order of the text.

    ``ends_a`` and ``ends_b`` say where each token ends; ``cuts`` are places where
    both sequences begin anew, the first at 0 and the last at the end.
    """
    a, b = np.searchsorted(ends_a, cuts, "right"), np.searchsorted(ends_b, cuts, "right")
    a, last, b = a[:-1], a[1:], b[:-1]
    linked_a, linked_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    open_ = a < last
    while open_.any():
        if not open_.all():
            a, last, b = a[open_], last[open_], b[open_]
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        linked_a.append(a[together])
        linked_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        open_ = a < last
    linked_a, linked_b = np.concatenate(linked_a), np.concatenate(linked_b)
    order = np.argsort(linked_a, kind="stable")
    return linked_a[order], linked_b[order]


class _Decimals:
    """Ids as decimal text with room for one sign behind each."""

    def __init__(self, most: int) -> None:
        self.table = Vocabulary.of([b"%d " % i for i in range(most)])

    def printed(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as ``a1,a2|b1;`` and where each begins, given the last A and B token of each group."""
        first_a, first_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
        n_a, n_b = last_a + 1 - first_a, last_b + 1 - first_b
        place_a = np.arange(len(ids_a)) + np.repeat(first_b, n_a)
        place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, n_b)
        ids, signs = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = ids_a, ids_b
        signs[place_a[last_a]], signs[place_b[last_b]] = ord("|"), ord(";")
        text, ends = self.table.spelled(ids), np.cumsum(self.table.sizes[ids])
        text[ends - 1] = signs
        return text, np.append(0, ends[place_b[last_b]])


def pair_numbers(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    """A number below the bytes of both vocabularies for each pair of tokens that end together."""
    size_a, size_b = a.sizes[ids_a], b.sizes[ids_b]
    return np.where(size_a >= size_b, a.starts[ids_a] + size_b - 1, len(a.letters) + b.starts[ids_b] + size_a - 1)


def b_of_pairs(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """The B token of each pair number, -1 for numbers that no pair has."""
    by_bytes = {token: i for i, token in reversed(list(enumerate(b.tokens()))) if token}
    ends = [by_bytes.get(token[-n:], -1) for token in a.tokens() for n in range(1, len(token) + 1)]
    return np.concatenate([np.array(ends, np.int64), np.repeat(np.arange(len(b.sizes)), b.sizes)])


def _narrow(numbers: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])


def _wide(numbers: np.ndarray) -> np.ndarray:
    out = np.zeros((len(numbers) // 3, 4), np.uint8)
    out[:, :3] = numbers.reshape(-1, 3)
    return out.view("<u4").ravel()


def _same_text(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens spell the text."""
    sizes = np.append(0, np.cumsum(vocabulary.sizes[ids]))[bounds]
    same = np.diff(sizes) == np.diff(offsets)
    if same.all():
        differ = np.append(0, np.cumsum(vocabulary.spelled(ids) != data))
        return np.diff(differ[offsets]) == 0
    for i in np.flatnonzero(same):
        own = vocabulary.spelled(ids[bounds[i] : bounds[i + 1]])
        same[i] = np.array_equal(own, data[offsets[i] : offsets[i + 1]])
    return same


ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "groups": "string"}


def aligned(docs: DataFrame, definition: str, model: bytes, text: str = "text", keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in every text.

    A encodes the text with a space in front, B the text, to which it adds one
    itself.  Returns the columns of ``docs`` but the text, with the numbers of A
    and B tokens, groups and links, ``groups_sha256``, the groups themselves if
    asked for (``a1,a2|b1;a3|b2,b3``), and ``links``, the number of each link's
    pair in 3 bytes.  Columns of these names are replaced.  Texts that are null
    or empty, and those that the tokens of A or B don't spell exactly, have no
    tokens: zeros and empty strings.  Repeated rows each give a row.
    """
    added = ALIGNED if keep_groups else {k: v for k, v in ALIGNED.items() if k != "groups"}
    kept = [c for c in docs.columns if c != text and c not in (*added, "links")]
    value = F.col(text).cast("string")
    rows = spread_for_cpu(docs).select(
        F.struct(*kept).alias("row"), F.when(F.length(value) > 0, F.concat(F.lit(" "), value)).alias("text"))
    fields = [T.StructField("row", rows.schema["row"].dataType)]
    fields += [T.StructField(name, T.StringType() if kind == "string" else T.LongType()) for name, kind in added.items()]
    schema = T.StructType([*fields, T.StructField("links", T.BinaryType())])
    a, b = byte_level_vocabulary(definition), sentence_piece_vocabulary(model)
    out = to_arrow_schema(schema)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_a, known_b, decimals = byte_level(definition), sentence_pieces(model), _Decimals(max(len(a.sizes), len(b.sizes)))
        for batch in batches:
            for block in in_blocks(batch, "text", ALIGNED_BYTES):
                yield pa.RecordBatch.from_arrays([block.column("row"), *_of_texts(block.column("text"), known_a, known_b, decimals)], schema=out)

    def _of_texts(texts: pa.Array, known_a: KnownPieces, known_b: KnownPieces, decimals: _Decimals) -> list[pa.Array]:
        data, offsets = flat(texts)
        cuts = spaced_cut_points(data, offsets)
        coded = distinct_pieces(data, cuts)
        ids_a, bounds_a = known_a.ids(data, offsets, cuts, *coded)
        ids_b, bounds_b = known_b.ids(data, offsets, cuts, *coded)
        spelled = _same_text(a, ids_a, bounds_a, data, offsets) & _same_text(b, ids_b, bounds_b, data, offsets)
        if not spelled.all():  # go on without the texts that have no tokens
            texts = pa.array([t if s else None for t, s in zip(texts.to_pylist(), spelled, strict=True)], pa.string())
            return _of_texts(texts, known_a, known_b, decimals)
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        lanes = np.unique(np.concatenate([offsets, cuts[np.searchsorted(cuts, np.arange(0, len(data), LANE_BYTES), "right") - 1]]))
        linked_a, linked_b = merged_in_lockstep(ends_a, ends_b, lanes)
        pairs = _narrow(pair_numbers(a, b, ids_a[linked_a], ids_b[linked_b]))
        of_text = np.searchsorted(linked_a, bounds_a)  # where each text's links begin
        n_links = np.diff(of_text)
        printed, begins = decimals.printed(ids_a, ids_b, linked_a, linked_b) if len(linked_a) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        printed, begins = printed.tobytes(), begins[of_text]
        groups = [printed[x : y - 1] if y > x else b"" for x, y in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
        digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
        columns = [pa.array(np.diff(bounds_a)), pa.array(np.diff(bounds_b)), pa.array(n_links), pa.array(n_links), pa.array(digests, pa.string())]
        if keep_groups:
            columns.append(pa.array([g.decode() for g in groups], pa.string()))
        ends = pa.py_buffer((of_text * 3).astype(np.int32))
        return [*columns, pa.Array.from_buffers(pa.binary(), len(n_links), [None, ends, pa.py_buffer(pairs)])]

    return rows.mapInArrow(align, schema).select("row.*", *added, "links")


def pair_counts(found: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each pair is linked in all of ``aligned``'s rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            total += np.bincount(_wide(flat(batch.column("links"))[0]), minlength=n_pairs)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    counted = found.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(n_pairs, np.int64)
    out[counted["pair"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def weighed(found: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``aligned``'s rows with ``count_sum`` and ``n_best`` in place of ``links``.

    ``count_sum`` adds up how often each link's pair is linked in all rows;
    ``n_best`` counts the links whose pair is the most frequent of its B token,
    ties included.  ``found`` is read twice, so pass rows that are stored.
    """
    a, b = byte_level_vocabulary(definition), sentence_piece_vocabulary(model)
    counts, of_pair = pair_counts(found, len(a.letters) + len(b.letters)), b_of_pairs(a, b)
    highest = np.zeros(len(b.sizes) + 1, np.int64)
    np.maximum.at(highest, of_pair, counts)
    best = (counts == highest[of_pair]) & (counts > 0)
    rows = found.select([c for c in found.columns if c not in ("count_sum", "n_best")])
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != "links"],
                           T.StructField("count_sum", T.LongType()), T.StructField("n_best", T.LongType())])
    out = to_arrow_schema(schema)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in in_blocks(batch, "links"):
                data, offsets = flat(block.column("links"))
                pairs, bounds = _wide(data), offsets // 3
                sums = [np.diff(np.append(0, np.cumsum(values[pairs]))[bounds]) for values in (counts, best.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*[block.column(f.name) for f in schema.fields[:-2]], *map(pa.array, sums)], schema=out)

    return rows.mapInArrow(weigh, schema)


def run_alignment(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Align two public tokenizers in every document and weigh the links by the corpus's counts."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        definition, model = a.read(), b.read()
    stored = scratch_dir(spark, "aligned")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned(docs, definition, model).write.option("compression", "zstd").parquet(stored)
    return weighed(spark.read.parquet(stored), definition, model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
