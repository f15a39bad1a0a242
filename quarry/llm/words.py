"""Splitting and hashing the words of whole text columns with NumPy.

An Arrow string column is one run of UTF-8 bytes. Words, lines or other runs
between separator bytes are found with array operations over that run, and
each gets a 64-bit hash, so no Python code runs per word. Two different words
share a hash only by chance, about one in 2**64 per pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are worked on at once; keeps a Python worker's memory small.
SLICE_BYTES = 2 << 20
#: Odd numbers with well mixed bits.
_PLACE, _LENGTH, _LEFT = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0xA24BAED4963EE407))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = byte_table(b" \t\n\v\f\r")
NEWLINE = byte_table(b"\n")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = np.array(x, np.uint64, ndmin=1)
    high = x >> np.uint64(30)
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        x ^= high
        x *= np.uint64(factor)
        np.right_shift(x, np.uint64(shift), out=high)
    x ^= high
    return x


@dataclass
class Words:
    """The words of a column: ``hashes[i]`` is that of bytes ``starts[i]`` to
    ``ends[i]`` of ``data``; row r holds words ``first[r]`` to ``first[r + 1]``,
    and its text is bytes ``offsets[r]`` to ``offsets[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each row starts; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(column: pa.Array, separators: np.ndarray = SPACE, fold: bool = False, foldable: np.ndarray | None = None) -> Words:
    """Find and hash the runs of bytes between separators in every row.
    ``fold`` hashes A-Z as a-z, with ``foldable`` only in words that have no
    other bytes than these."""
    data, offsets = text_bytes(column)
    return runs(data, offsets, ~separators[data], fold, foldable)


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: bool = False, foldable: np.ndarray | None = None) -> Words:
    """The same for the runs of bytes that are ``inside`` a word."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens = inside & edge[:-1]
    opens[1:] |= inside[1:] & ~inside[:-1]
    closes = inside & edge[1:]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _hash(data, starts, ends, fold, foldable))


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool, foldable: np.ndarray | None) -> np.ndarray:
    """Each 8-byte piece of a word is mixed with its place in the word; the sum
    of the pieces is mixed with the word's length."""
    length, at = ends - starts, starts
    if fold and foldable is not None:
        other = np.append(0, np.cumsum(~foldable[data]))
        at = np.where(other[ends] > other[starts], starts + len(data), starts)
        data = np.concatenate([_LOWER[data], data])
    elif fold:
        data = _LOWER[data]
    data = np.append(data, np.zeros(8, np.uint8))
    pieces = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    total = mix(mix(pieces[at] & _FIRST_BYTES[np.minimum(length, 8)]) + _PLACE)
    long = np.flatnonzero(length > 8)
    if len(long):
        more = (length[long] - 1) // 8
        first = np.cumsum(more) - more
        place = np.arange(first[-1] + more[-1]) - np.repeat(first, more) + 1
        left = np.minimum(np.repeat(length[long], more) - 8 * place, 8)
        piece = pieces[np.repeat(at[long], more) + 8 * place] & _FIRST_BYTES[left]
        total[long] += np.add.reduceat(mix(mix(piece) + _PLACE * (place + 1).astype(np.uint64)), first)
    return mix(total + _LENGTH * length.astype(np.uint64))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of per-word values by row."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def join_runs(hashes: np.ndarray, size: int, longer: int) -> np.ndarray:
    """From the hashes of all runs of ``size`` words, those of all runs of
    ``longer`` words, up to twice as many: a run is told by its first and its
    last ``size`` words."""
    apart = longer - size
    return mix(hashes[: len(hashes) - apart] * _LEFT + hashes[apart:])


def lengths_up_to(size: int) -> list[int]:
    """Run lengths from 1 to ``size``, each at most twice the one before."""
    return [1] if size == 1 else [*lengths_up_to((size + 1) // 2), size]


def inside_rows(words: Words, size: int) -> np.ndarray:
    """The first words of all runs of ``size`` words that lie inside one row."""
    n = max(0, len(words.hashes) - size + 1)
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    return np.flatnonzero(left >= size)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie inside one row, and the
    index of each run's first word."""
    at, hashes = inside_rows(words, size), words.hashes
    if not len(at):
        return np.zeros(0, np.uint64), at
    for shorter, longer in itertools.pairwise(lengths_up_to(size)):
        hashes = join_runs(hashes, shorter, longer)
    return mix(hashes[at]), at


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or
    one longer row. No row is cut."""
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
        i = 0
        while i < len(ends):
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(i, j - i)
            i = j
