"""Text columns of Arrow batches as flat byte arrays, and the words in them.

Python tasks receive documents as Arrow batches.  Looking at one document at
a time costs more than the work itself, so the helpers here treat all texts of
a block as one byte array with offsets and let numpy handle them together.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 20

#: The bytes that separate words: space, tab, newline, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(20240521).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets of the n texts in it."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_blocks(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts take about ``limit`` bytes, whole rows each."""
    _, offsets = flat(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; every other character stays."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and where each text's words begin.

    Words are runs of anything but the separators of ``IS_SPACE``; text i has
    the words ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    inside = np.append(~IS_SPACE[data], False)
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (new_text | ~before))
    ends = np.flatnonzero(before & (new_text | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, or of 64-bit values, from one running sum."""
    total = np.zeros(len(data) + 1, np.uint64)
    codes = _CODES[data] if data.dtype == np.uint8 else data
    np.cumsum(codes * _power(_MULTIPLIER, len(data)), out=total[1:])
    at_start = _power(_INVERSE, len(data) + 1)[starts]
    return mix((total[ends] - total[starts]) * at_start + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items, given the items' hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[i : i + n]
    return mix(out)
