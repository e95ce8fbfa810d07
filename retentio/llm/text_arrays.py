"""Numpy views of Arrow text columns: bytes, words and word shingles.

Every helper works on one chunk of whole texts. `text_chunks` cuts an Arrow
batch into chunks of a bounded number of bytes (a longer text is a chunk of
its own), so temporary arrays stay small however long a batch is.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 2**64, size=256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


class Chunk(NamedTuple):
    """Whole texts in one byte array: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j is bytes starts[j]:ends[j]; text i owns words offsets[i]:offsets[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string or binary column into chunks of about `max_bytes` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Chunk(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last
    # Workers live as long as the job, so each hands back what earlier batches took.
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def find_words(chunk: Chunk, apart: np.ndarray = _SPACE) -> Words:
    """Locate the words of every text; a word never crosses texts, nor a byte that `apart` marks."""
    inside = np.zeros(len(chunk.data) + 2, dtype=bool)
    np.logical_not(apart[chunk.data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = chunk.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def word_hashes(chunk: Chunk, words: Words, fold_case: bool) -> np.ndarray:
    """64-bit hash of each word's bytes; `fold_case` reads A-Z as a-z."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[chunk.data]
    return range_hashes(values, words.starts, words.ends)


def run_values(items: np.ndarray, size: int) -> np.ndarray:
    """Polynomial of every run of `size` consecutive items (none if there are fewer)."""
    if len(items) < size:
        return np.zeros(0, dtype=np.uint64)
    total, reach = items, 1
    for bit in bin(size)[3:]:  # double the reach, and add one item where the size is odd
        total = total[:-reach] * _SHINGLE_BASE ** np.uint64(reach) + total[reach:]
        reach *= 2
        if bit == "1":
            total = total[:-1] * _SHINGLE_BASE + items[reach:]
            reach += 1
    return total


def sequence_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive items (none if there are fewer)."""
    return mix(run_values(items, size))


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every text, in text order, and their offsets.

    A text with fewer than `size` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = sequence_hashes(hashes, size)
    owner_ends = np.repeat(offsets[1:], counts)
    whole = runs[np.arange(len(runs)) + size <= owner_ends[:len(runs)]]
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    result_offsets = np.concatenate(([0], np.cumsum(amounts)))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return whole, result_offsets
    result = np.empty(result_offsets[-1], dtype=np.uint64)
    is_short = np.zeros(len(result), dtype=bool)
    is_short[result_offsets[short]] = True
    result[~is_short] = whole
    for i in short:
        run = hashes[offsets[i]:offsets[i + 1]]
        result[result_offsets[i]] = sequence_hashes(run, len(run))[0] ^ np.uint64(len(run))
    return result, result_offsets


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range values[starts[i]:ends[i]]; equal ranges have equal hashes."""
    powers, inverses = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])
