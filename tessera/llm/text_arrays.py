"""Array operations over the UTF-8 bytes of an Arrow text column.

A batch of texts is one long byte array plus row bounds, so words, windows and
their hashes come from a few numpy passes instead of a Python loop per word.
Batches are cut into blocks of a few megabytes (:func:`text_blocks`) to bound
the memory of the helper arrays; a single text longer than that forms a block
of its own and needs about 60 bytes of memory per byte of text.

Hashes are 64-bit: the sum of keyed symbols times powers of an odd base, moved
to a common origin and mixed. Equal sequences always get equal hashes. Two
different ones collide with a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
# For work that gains nothing from larger blocks: its helper arrays stay in the processor's cache.
SMALL_BLOCK = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = _cumulative_powers(_BASE, size)
            self.down = _cumulative_powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


def _cumulative_powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _Powers()


class SequenceHasher:
    """Hashes any number of slices of one symbol sequence after a single pass over it."""

    def __init__(self, keys: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(keys) + 1)
        self._sums = np.zeros(len(keys) + 1, dtype=np.uint64)
        np.cumsum(keys * up[:-1], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class TextBlock:
    """Some consecutive rows of a batch: their bytes back to back, and where each row starts."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def byte_hasher(self) -> SequenceHasher:
        return SequenceHasher(BYTE_KEYS[self.data])

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sums a per-byte array over each row."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@dataclass
class Words:
    """Word spans of a block; ``bounds[r]:bounds[r + 1]`` are the words of row ``r``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Indexes of the words at which a window of ``length`` words of one row starts."""
        index = np.arange(len(self.starts))
        return index[index + length <= self.bounds[1:][self.rows]]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a text or binary column into blocks; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextBlock(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(block: TextBlock, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of word bytes, never crossing a row bound."""
    padded = np.zeros(len(block.data) + 2, dtype=bool)
    inside = padded[1:-1]
    inside[:] = is_word[block.data]
    row_starts = block.bounds[:-1]
    row_starts = row_starts[row_starts < len(block.data)]
    opens = inside & ~padded[:-2]
    opens[row_starts] = inside[row_starts]
    closes = inside & ~padded[2:]
    row_ends = block.bounds[1:]
    row_ends = row_ends[row_ends > 0] - 1
    closes[row_ends] = inside[row_ends]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds))


def word_hashes(block: TextBlock, words: Words, fold_case: bool = False) -> np.ndarray:
    """One hash per word; ``fold_case`` treats A-Z as a-z."""
    hasher = SequenceHasher(BYTE_KEYS[LOWER[block.data]]) if fold_case else block.byte_hasher
    return hasher.slices(words.starts, words.ends)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows of ``length`` word hashes beginning at ``starts``."""
    return SequenceHasher(hashes).slices(starts, starts + length)


def within_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Makes hashes differ between rows, so that equal values mean equal content in one row."""
    return mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """True at every position that one of the spans covers."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range [start, start + length), one range after another."""
    if len(starts) == 0:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(len(shift)) + shift
