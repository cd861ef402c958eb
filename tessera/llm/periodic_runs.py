"""Finds stretches of words that repeat with a period, and collapses them to their first period.

A run of period ``q`` is a stretch in which words ``q`` apart are equal and that
no neighbouring word extends. It qualifies from 12 words on if it holds its
period twice. So every word of a qualifying run occurs twice inside it, and a
word that occurs once in a segment of a text can be in no run: it splits the
segment. The parts are judged again, each by its own counts, until no word is
too rare. In ordinary prose next to nothing survives that.

The surviving segments are scanned lag by lag. Short lags compare the segment
with itself, moved by the lag. For lags from ``2h`` to ``4h``, blocks of ``h`` words
at multiples of ``h`` are compared with what follows ``2h`` to ``4h`` words later: a
run that long holds such a block whole. All lags together take n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import text_arrays as ta

MIN_WORDS = 12
# Lags below this are compared word by word, longer ones block by block.
SHORT_LAGS = 16
# Splitting stops after this many visits per word; what is left is scanned as it is, with the same result.
VISITS = 64
RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed string"


def _neighbours(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the places of the same key before and after it (-1 and the length if none)."""
    size = len(keys)
    before, after = np.full(size, -1), np.full(size, size)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def split_at_rare_words(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments in which every word occurs twice or more.

    ``keys`` identify words and differ between texts; ``bounds`` are the texts' limits.
    """
    before, after = _neighbours(keys)
    starts, ends = bounds[:-1], bounds[1:]
    done_starts, done_ends = [], []
    visits = 0
    while True:
        long_enough = ends - starts >= MIN_WORDS
        starts, ends = starts[long_enough], ends[long_enough]
        lengths = ends - starts
        visits += int(lengths.sum())
        if len(starts) == 0 or visits > VISITS * len(keys):
            break
        place = ta.concatenated_ranges(starts, lengths)
        segment = np.repeat(np.arange(len(starts)), lengths)
        rare = (before[place] < starts[segment]) & (after[place] >= ends[segment])
        splits = np.bincount(segment[rare], minlength=len(starts)) > 0
        done_starts.append(starts[~splits])
        done_ends.append(ends[~splits])
        cuts = place[rare]
        starts = np.sort(np.concatenate([starts[splits], cuts + 1]))
        ends = np.sort(np.concatenate([ends[splits], cuts]))
    return np.concatenate([*done_starts, starts]), np.concatenate([*done_ends, ends])


def _short_lag_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for lag in range(1, min(SHORT_LAGS, len(keys))):
        equal = np.zeros(len(keys) - lag + 2, dtype=np.int8)
        equal[1:-1] = keys[lag:] == keys[:-lag]
        steps = np.diff(equal)
        starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        kept = ends - starts >= max(lag, MIN_WORDS - lag)
        yield starts[kept], ends[kept] + lag, np.full(int(kept.sum()), lag)


def _common_length(hasher: ta.SequenceHasher, left: np.ndarray, right: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from ``left`` and ``right`` on, forwards (step 1) or backwards (step -1)."""
    low, high = np.zeros_like(room), room.copy()
    while True:
        open_ends = np.flatnonzero(low < high)
        if len(open_ends) == 0:
            return low
        middle = (low[open_ends] + high[open_ends] + 1) // 2
        a, b = left[open_ends], right[open_ends]
        if step > 0:
            agree = hasher.slices(a, a + middle) == hasher.slices(b, b + middle)
        else:
            agree = hasher.slices(a - middle, a) == hasher.slices(b - middle, b)
        low[open_ends[agree]] = middle[agree]
        high[open_ends[~agree]] = middle[~agree] - 1


def _long_lag_runs(keys: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    hasher = ta.SequenceHasher(keys)
    half = SHORT_LAGS // 2
    while 4 * half <= longest:
        at = np.arange(len(keys) - half + 1)
        hashes = hasher.slices(at, at + half)
        blocks, lags = [], []
        for further in (2, 3):
            block = at // half * half - further * half
            block, place = block[block >= 0], at[block >= 0]
            match = hashes[block] == hashes[place]
            blocks.append(block[match])
            lags.append(place[match] - block[match])
        block, lag = np.concatenate(blocks), np.concatenate(lags)
        # Of neighbouring blocks that match at one lag, the first stands for the run.
        order = np.lexsort((block, lag))
        block, lag = block[order], lag[order]
        head = np.ones(len(block), dtype=bool)
        head[1:] = (lag[1:] != lag[:-1]) | (block[1:] != block[:-1] + half)
        block, lag = block[head], lag[head]
        starts = block - _common_length(hasher, block, block + lag, block, -1)
        ends = block + _common_length(hasher, block, block + lag, len(keys) - block - lag, 1)
        kept = ends - starts >= lag
        yield starts[kept], (ends + lag)[kept], lag[kept]
        half *= 2


def find_runs(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all qualifying runs, in order of start, then period."""
    seg_starts, seg_ends = split_at_rare_words(keys, bounds)
    lengths = seg_ends - seg_starts
    if len(lengths) == 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    # Surviving segments stand back to back, each followed by a symbol that occurs nowhere else.
    place = ta.concatenated_ranges(seg_starts, lengths + 1)
    last = np.cumsum(lengths + 1) - 1
    symbols = keys[np.minimum(place, len(keys) - 1)]
    symbols[last] = ta.mix(np.arange(len(last), dtype=np.uint64) ^ np.uint64(0xA5A5A5A5 << 32))
    found = [*_short_lag_runs(symbols), *_long_lag_runs(symbols, int(lengths.max()))]
    starts, ends, periods = (np.concatenate(part) for part in zip(*found))
    # A run also shows at multiples of its period; the smallest one names it.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    first = np.ones(len(starts), dtype=bool)
    first[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, lengths, periods = place[starts[first]], (ends - starts)[first], periods[first]
    order = np.lexsort((periods, starts))
    return starts[order], (starts + lengths)[order], periods[order]


def _runs_and_rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for block in ta.text_blocks(texts):
            words = ta.find_words(block)
            keys = ta.within_row(ta.word_hashes(block, words), words.rows)
            starts, ends, periods = find_runs(keys, words.bounds)
            dropped = ta.covered(len(keys), starts + periods, ends - starts - periods)
            loses = np.add.reduceat(np.append(dropped, False), words.bounds[:-1]) * (words.counts > 0) > 0
            raw, collapsed = block.data.tobytes(), []
            for row in range(len(block)):
                found = raw[block.bounds[row] : block.bounds[row + 1]].split()
                if loses[row]:
                    found = compress(found, (~dropped[words.bounds[row] : words.bounds[row + 1]]).tolist())
                collapsed.append(b" ".join(found).decode())
            offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
            parts = [starts - words.bounds[words.rows[starts]], ends - starts, periods]
            runs = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(block.first_row, len(block)),
                    pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), runs),
                    pa.array(collapsed, pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs of every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (word number of the start, length and
    smallest period, by start, then period) and ``collapsed``, the kept words joined
    by single spaces. Words are runs of anything but ASCII white space, compared
    exactly. A word goes if any run holds it after that run's first period.

    NULL and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are judged each on its own; extra columns are ignored. A text
    is handled whole by one task, which needs some 150 bytes of memory per byte
    of the longest text.
    """
    return docs.select("doc_id", "text").mapInArrow(_runs_and_rests, RESULT)
