"""Words of whole text columns as NumPy arrays, for functions that run inside tasks.

A word is a maximal run of characters other than space and the controls 0x09
to 0x0D.  Those separators are single bytes in UTF-8, so words are found and
hashed on the bytes of an Arrow column, without making a Python string of any.
Memory is bounded by :data:`CHUNK_BYTES` of text at a time, or by one text
where a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task.
CHUNK_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= _MIX_1
    out ^= out >> np.uint64(27)
    out *= _MIX_2
    out ^= out >> np.uint64(31)
    return out


#: A fixed random value for each byte; separators count nothing.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[_SPACE] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
#: Everything in ASCII but letters and digits, for words without punctuation.
_MARKS = np.zeros(256, bool)
_MARKS[[code for code in range(128) if not chr(code).isalnum()]] = True
_BYTE_PLAIN = _BYTE_LOWER.copy()
_BYTE_PLAIN[_MARKS] = 0
_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64; kept for later calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if count <= 2 * CHUNK_BYTES:
            _POWERS[base] = have
    return have[:count]


class Words(NamedTuple):
    """Words of a column: byte range and hash of each, and where each row's begin."""

    data: np.ndarray    #: bytes of all texts
    offsets: np.ndarray  #: byte offset of each row, and the end
    start: np.ndarray   #: byte offset of each word
    end: np.ndarray
    hash: np.ndarray    #: unsigned 64-bit hash of each word
    first: np.ndarray   #: number of the first word of each row, and the total


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array | pa.ChunkedArray, lower: bool = False, plain: bool = False) -> Words:
    """Find and hash the words of a text column; ``lower`` folds A-Z to a-z.

    With ``plain``, ASCII punctuation separates words too, and A-Z are folded.
    """
    data, offsets = text_bytes(column)
    inside = ~(_MARKS if plain else _SPACE)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]  # rows with text
    begins[at] = inside[at]
    ends[at[1:] - 1] = inside[at[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, _hash(data, start, end, _BYTE_PLAIN if plain else _BYTE_LOWER if lower else _BYTE),
                 np.searchsorted(start, offsets))


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    out, done = np.empty(len(start), np.uint64), 0
    while done < len(start):
        stop = max(done + 1, int(np.searchsorted(start, start[done] + CHUNK_BYTES)))
        low, high = start[done], end[stop - 1]
        weighed = table[data[low:high]] * powers(_BASE, high - low)
        out[done:stop] = np.add.reduceat(weighed, start[done:stop] - low)
        out[done:stop] *= powers(pow(_BASE, -1, 1 << 64), high - low)[start[done:stop] - low]
        done = stop
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` have none.

    Windows run over row borders; callers leave those out (see ``first``).
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out, width, done = None, 1, 0
    power = words  # hashes of windows of `width` words
    while size:
        if size & width:
            part = power[done:]
            out = part.copy() if out is None else mix(out[:len(part)] * _ODD + part)
            done += width
            size -= width
        if size:
            power = mix(power[:-width] * _ODD + power[width:])
            width *= 2
    return out


def in_rows(first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words from which ``size`` words fit into their row."""
    keep = np.ones(max(first[-1], 0), bool)
    for back in range(1, size):
        at = first[1:] - back
        keep[at[at >= first[:-1]]] = False
    return np.flatnonzero(keep)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(
            zero_copy_only=False))
        done = 0
        while done < batch.num_rows:
            before = size[done - 1] if done else 0
            stop = max(done + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(done, stop - done)
            done = stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, row after row, and their bounds.

    A row with fewer words has its whole sequence as one; a row without words
    has none.  Repeats within a row are kept.
    """
    count = np.diff(words.first)
    out = np.zeros(len(words.hash), np.uint64)
    full = window_hashes(words.hash, size)
    out[:len(full)] = full
    take = np.zeros(len(out), bool)
    take[in_rows(words.first, size)] = True
    for short in range(1, size):
        at = words.first[:-1][count == short]
        if len(at):
            out[at] = window_hashes(words.hash, short)[at]
            take[at] = True
    return out[take], np.concatenate(([0], np.cumsum(take)))[words.first]


def distinct_in_rows(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their bounds."""
    rows = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.cumsum([0, *map(len, rows)])
    return (np.concatenate(rows) if rows else values[:0]), sizes
