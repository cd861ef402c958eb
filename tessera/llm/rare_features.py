"""Fingerprints of texts made of their least probable byte windows.

Every 16-byte window of a text has an entropy. How often each entropy occurs is
counted over the whole corpus; the rarer it is, the better it tells texts apart.
Of any 32 neighbouring windows the rarest one gets a vote, and windows with
enough votes become features. A text that keeps a passage keeps its features.
Texts under 128 bytes hold few such windows, so all their 4-byte strings are
features too.

Features are inserted into Bloom filters of 2048 bits, 160 to a filter, one
filter after another. Two fingerprints are compared filter by filter through the
bits they share beyond what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import text_arrays as ta

WINDOW = 16
NEIGHBOURS = 32
VOTES = 4
SHORT_TEXT = 128
SHORT_WINDOW = 4
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Entropies are counted in thousandths of the greatest possible one.
LEVELS = 1000
# Windows of hardly any content, such as ruled lines, are rare but alike everywhere: they come last.
POOR = 300
# Shared bits count from this far between chance and full agreement.
CHANCE_MARGIN = 0.1

# Texts are worked on in small portions: the arrays beside them take some 80 times their size.
PORTION_ROWS = 500
PORTION_BYTES = 1 << 19

_FILTER_BYTES = FILTER_BITS // 8
_CHUNK = 1 << 16
_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)
# count * log2(count) in whole steps, so that running sums stay exact, and what one more equal byte adds.
_WEIGHT = np.rint(_SCALE * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64)
_GAIN = np.diff(_WEIGHT, prepend=0)


def _equal_in_reach(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte occurs in the window that starts at it, and in the one that ends at it."""
    ahead, behind = np.ones(len(data), dtype=np.uint8), np.ones(len(data), dtype=np.uint8)
    for begin in range(0, len(data), _CHUNK):
        piece = data[begin : begin + _CHUNK]
        for gap in range(1, WINDOW):
            moved = data[begin + gap : begin + gap + len(piece)]
            equal = (piece[: len(moved)] == moved).view(np.uint8)
            ahead[begin : begin + len(moved)] += equal
            behind[begin + gap : begin + gap + len(moved)] += equal
    return ahead, behind


def window_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data``, from 0 (one repeated byte) to 1000."""
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    ahead, behind = _equal_in_reach(data)
    sums = np.empty(len(data) - WINDOW + 1, dtype=np.int64)
    sums[0] = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    np.cumsum(_GAIN[behind[WINDOW:]] - _GAIN[ahead[: len(data) - WINDOW]], out=sums[1:])
    sums[1:] += sums[0]
    most = _WEIGHT[WINDOW]
    return (most - sums) * LEVELS // most


def _windows_of_rows(block: ta.TextBlock) -> np.ndarray:
    """True at every window of the block that lies within one text."""
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    places = np.arange(max(len(block.data) - WINDOW + 1, 0))
    return places + WINDOW <= ends[: len(places)]


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS + 1, dtype=np.int64)
    for batch in batches:
        for block in ta.text_blocks(batch.column(0), PORTION_BYTES):
            levels = window_levels(block.data)
            counts += np.bincount(levels[_windows_of_rows(block)], minlength=LEVELS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], names=["level", "windows"])


def rarity_ranks(docs: DataFrame) -> list[int]:
    """The place of each of the 1001 entropy levels in the order of choice, rarest first, over all texts of ``docs``."""
    counted = docs.select("text").mapInArrow(_count_levels, "level bigint, windows bigint")
    counts = dict(counted.groupBy("level").agg(F.sum("windows")).collect())
    order = sorted(range(LEVELS + 1), key=lambda level: (level < POOR, counts.get(level, 0), -level))
    ranks = [0] * (LEVELS + 1)
    for rank, level in enumerate(order):
        ranks[level] = rank
    return ranks


def _features(block: ta.TextBlock, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each feature, in text order; a feature that repeats in a text counts once."""
    inside = _windows_of_rows(block)
    place_bits = int(len(block.data)).bit_length()
    row_of = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(inside)][inside]
    # The row comes first, so that a text's last windows never vote for the next text.
    order = np.full(len(inside) + NEIGHBOURS, np.iinfo(np.int64).max)
    rarity = ranks[window_levels(block.data)[inside]] + (row_of << 10)
    order[: len(inside)][inside] = (rarity << place_bits) | np.flatnonzero(inside)
    reach = 1
    while reach < NEIGHBOURS:
        np.minimum(order[:-reach], order[reach:], out=order[:-reach])
        reach *= 2
    winners = order[: len(inside)][inside] & ((1 << place_bits) - 1)
    starts = np.flatnonzero(np.bincount(winners, minlength=1) >= VOTES)
    rows = np.searchsorted(block.bounds, starts, side="right") - 1
    ends = starts + WINDOW
    # The strings of short texts; one shorter than such a string counts as a whole.
    lengths = np.diff(block.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < SHORT_TEXT))
    strings = np.maximum(lengths[short] - SHORT_WINDOW + 1, 1)
    short_rows = np.repeat(short, strings)
    short_starts = ta.concatenated_ranges(block.bounds[short], strings)
    short_ends = np.minimum(short_starts + SHORT_WINDOW, block.bounds[short_rows + 1])
    rows = np.concatenate([rows, short_rows])
    hashes = block.byte_hasher.slices(np.concatenate([starts, short_starts]), np.concatenate([ends, short_ends]))
    _, first = np.unique(ta.within_row(hashes, rows), return_index=True)
    first = first[np.lexsort((first, rows[first]))]
    return rows[first], hashes[first]


def digest_rows(block: ta.TextBlock, ranks: np.ndarray) -> list[str]:
    """The fingerprint of every row: per filter its number of features and its bits, in base 64."""
    rows, hashes = _features(block, ranks)
    counts = np.bincount(rows, minlength=len(block))
    filters = -(-counts // FEATURES_PER_FILTER)
    bounds = np.concatenate([[0], np.cumsum(filters)])
    position = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    number = bounds[rows] + position // FEATURES_PER_FILTER
    table = np.zeros((int(bounds[-1]), 1 + _FILTER_BYTES), dtype=np.uint8)
    table[:, 0] = np.bincount(number, minlength=len(table))
    for turn in range(BITS_PER_FEATURE):
        bit = (hashes >> np.uint64(11 * turn)).astype(np.int64) % FILTER_BITS
        np.bitwise_or.at(table, (number, 1 + bit // 8), (1 << (bit % 8)).astype(np.uint8))
    return [base64.b64encode(table[bounds[row] : bounds[row + 1]]).decode() for row in range(len(block))]


def _digest_columns(columns: list[pa.Array], ranks: np.ndarray) -> list[pa.Array]:
    """Fingerprints of some text columns; texts that meet again, such as copies, are worked on once."""
    pool = pa.chunked_array([column.fill_null("") for column in columns]).dictionary_encode().combine_chunks()
    found: list[str] = []
    for block in ta.text_blocks(pool.dictionary, PORTION_BYTES):
        found += digest_rows(block, ranks)
    digests = pa.array(found, pa.string()).take(pool.indices)
    return [digests.slice(number * len(column), len(column)) for number, column in enumerate(columns)]


def fingerprint_texts(frame: DataFrame, columns: Mapping[str, str], ranks: list[int]) -> DataFrame:
    """``frame`` with one fingerprint column for each text column of ``columns`` (text column to new name).

    The text columns themselves are dropped. ``ranks`` come from :func:`rarity_ranks`;
    only fingerprints made with the same ranks can be compared. Equal texts have
    equal fingerprints. That of a NULL or empty text is the empty string. Repeated
    rows and all other columns come through as they are.
    """
    kept = [name for name in frame.columns if name not in columns]
    clash = set(kept) & set(columns.values())
    if clash:
        raise ValueError(f"columns already there: {sorted(clash)}")
    schema = T.StructType([*frame.select(*kept).schema.fields, *[T.StructField(n, T.StringType()) for n in columns.values()]])
    table = np.array(ranks, dtype=np.int64)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, PORTION_ROWS):
                part = batch.slice(begin, PORTION_ROWS)
                made = _digest_columns([part.column(name) for name in columns], table)
                yield pa.RecordBatch.from_arrays([*[part.column(name) for name in kept], *made], names=schema.names)

    return frame.select(*kept, *columns).mapInArrow(fingerprint, schema)


def likeness(left: str, right: str) -> float:
    """How much two fingerprints agree, from 0 (no more than chance) to 1 (the same features).

    Each filter of the shorter fingerprint counts with its best counterpart, by its number of features.
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    few, many = sorted((left, right), key=lambda digest: (len(digest), digest))
    few, many = (np.frombuffer(base64.b64decode(d), dtype=np.uint8).reshape(-1, 1 + _FILTER_BYTES) for d in (few, many))
    other = np.ascontiguousarray(many[:, 1:]).view(np.uint64)
    other_bits = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row in few:
        bits = row[1:].copy().view(np.uint64)
        own_bits = int(np.bitwise_count(bits).sum(dtype=np.int64))
        shared = np.bitwise_count(other & bits).sum(axis=1, dtype=np.int64)
        most = np.minimum(other_bits, own_bits)
        chance = other_bits * own_bits / FILTER_BITS
        least = chance + CHANCE_MARGIN * (most - chance)
        agreed = (shared - least) / np.maximum(most - least, 1e-9)
        total += float(row[0]) * min(1.0, max(0.0, float(agreed.max())))
    return total / float(few[:, 0].sum(dtype=np.int64))


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """:func:`likeness` of two fingerprint columns; NULL counts as the fingerprint of an empty text."""
    return pa.array([likeness(a.as_py() or "", b.as_py() or "") for a, b in zip(left, right)], pa.float64())
