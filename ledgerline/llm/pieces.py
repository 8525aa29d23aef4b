"""Texts as short pieces that tokenizers handle one by one, each distinct piece once.

Tokenizers first cut a text into words and never merge across the cuts.  Most
words repeat, so a worker tokenizes every distinct piece between such cuts once
and remembers its ids, also for the tasks that it runs later.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.text import IS_SPACE

#: Distinct pieces that a worker remembers before it starts anew; bounds its memory.
PIECES_KEPT = 500_000

# First bytes of characters that are certainly no white space.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = True
SOLID[0xC3:0xE1] = True
SOLID[0xE4:0xF5] = True

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK = SOLID & ~_LETTER & (np.arange(256) < 0x80) & ~np.isin(np.arange(256), np.arange(0x30, 0x3A))
_ACCENTED = np.zeros(256, bool)  # second bytes of the letters from U+00C0 to U+00FF
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False


def _starts(cuts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The marked places and the start of every text that isn't empty."""
    cuts[offsets[offsets < len(cuts)]] = True
    return np.flatnonzero(cuts)


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places to cut texts such that no word of a byte-level BPE's split pattern is cut.

    A white-space character directly before any other character always begins
    a word, and so does a punctuation mark directly behind a letter.
    """
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = IS_SPACE[data[:-1]] & SOLID[data[1:]]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cuts[inner - 1] = False
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
    cuts[1:] |= letter[:-1] & _MARK[data[1:]]
    return _starts(cuts, offsets)


def spaced_cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where every tokenizer that marks spaces begins a token: a space or line break behind a word."""
    behind = np.zeros(len(data), bool)
    behind[1:] = SOLID[data[:-1]] & (data[:-1] < 0x80)
    behind[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)  # two-byte letters
    return _starts(behind & ((data == 0x20) | (data == 0x0A)), offsets)


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each piece between cuts its number, and the distinct pieces by number."""
    ends = np.append(cuts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class KnownPieces:
    """Ids of distinct pieces of text, each tokenized once until the list is full.

    ``tokenize`` gives the ids of some pieces, one after the other, and the
    number of ids of each.
    """

    def __init__(self, tokenize: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.tokenize = tokenize
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.tokens = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[i] is where piece i begins and the one before ends

    def numbered(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of some distinct pieces, new ones tokenized first."""
        if len(self.numbers) > PIECES_KEPT:
            self.clear()
        pieces, known = pieces.to_pylist(), len(self.numbers)
        found = np.fromiter((self.numbers.setdefault(p, len(self.numbers)) for p in pieces), np.int64, len(pieces))
        new = [pieces[i] for i in np.flatnonzero(found >= known)]
        if new:
            ids, lengths = self.tokenize(new)
            begin, n = self.ends[known], len(self.numbers) + 1
            if begin + len(ids) > len(self.tokens):
                self.tokens = np.concatenate([self.tokens, np.zeros(max(len(self.tokens), len(ids)), np.uint32)])
            if n > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(new)), np.int64)])
            self.tokens[begin : begin + len(ids)] = ids
            self.ends[known + 1 : n] = begin + np.cumsum(lengths)
        return found

    def ids(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray,
            codes: np.ndarray, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after the other, and where each text's ids begin."""
        number = self.numbered(pieces)[codes]
        lengths = self.ends[number + 1] - self.ends[number]
        ids = self.tokens[gathered(self.ends[number], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.searchsorted(cuts, offsets)]


def _each(tokenizer: Tokenizer, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())), lengths


def _together(tokenizer: Tokenizer, n_bytes: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids of pieces that each begin a word, tokenized as one text; the tokens' lengths tell them apart."""
    runs = [b"".join(pieces[i : i + 200]).decode() for i in range(0, len(pieces), 200)]
    ids, _ = _each(tokenizer, [r.encode() for r in runs])
    token_ends, ends = np.cumsum(n_bytes[ids]), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    places = np.searchsorted(token_ends, ends)
    if len(ends) and (places[-1] >= len(ids) or (token_ends[places] != ends).any()):
        return None
    return ids, np.diff(places, prepend=-1)


@lru_cache(maxsize=2)
def byte_level(definition: str) -> KnownPieces:
    """The pieces that this worker has tokenized with a byte-level BPE of the tokenizers library."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    for token, number in vocabulary.items():
        n_bytes[number] = len(token)  # a byte-level token has one letter for each byte

    def tokenize(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        word = np.fromiter((len(p) > 1 and bool(IS_SPACE[p[0]] and SOLID[p[1]]) for p in pieces), bool, len(pieces))
        found = _together(tokenizer, n_bytes, [pieces[i] for i in np.flatnonzero(word)])
        if found is None:
            return _each(tokenizer, pieces)
        ids, lengths = found
        other_ids, other_lengths = _each(tokenizer, [pieces[i] for i in np.flatnonzero(~word)])
        order = np.argsort(np.concatenate([np.flatnonzero(word), np.flatnonzero(~word)]), kind="stable")
        all_ids, all_lengths = np.concatenate([ids, other_ids]), np.concatenate([lengths, other_lengths])
        starts = np.cumsum(all_lengths) - all_lengths
        return all_ids[gathered(starts[order], all_lengths[order])], all_lengths[order]

    return KnownPieces(tokenize)
