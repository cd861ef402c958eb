"""Benchmark decontamination by Wu-Manber search over words.

Every ten consecutive words of a benchmark item form a pattern. A table maps
each pair of words to the distance a search may skip when it reads that pair:
most pairs occur in no pattern, so nine positions out of ten are never looked
at. Where the distance is zero, the pair selects a bucket of patterns that end
in it, and comparing word by word confirms an occurrence.

Many searches advance together, one per stretch of text, so that each step is a
few array operations over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.sources.landing import read_table

# Digits, letters and every byte of a non-ASCII character belong to words.
ALPHANUMERIC = ta.byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
WINDOW = 10
STRETCH = 512
TABLE_BITS = 20
# Benchmark text searched for in one pass; more text takes more passes over the documents.
PASS_BYTES = 32 << 20


class PatternSet:
    """Word patterns of one length with their shift table and suffix buckets."""

    def __init__(self, patterns: np.ndarray, items: list[list[str]]) -> None:
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.shifts = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int32)
        for end in range(self.block - 1, self.length):
            slots = self._slots(patterns[:, end - self.block + 1], patterns[:, end])
            np.minimum.at(self.shifts, slots, self.length - 1 - end)
        suffix = self._slots(patterns[:, self.length - self.block], patterns[:, -1])
        order = np.argsort(suffix, kind="stable")
        self.patterns = patterns[order]
        self.items = [items[i] for i in order]
        self.bucket_starts = np.searchsorted(suffix[order], np.arange((1 << TABLE_BITS) + 1)).astype(np.int32)

    @staticmethod
    def _slots(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (ta.mix(first * np.uint64(3) + last) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, hashes: np.ndarray, words: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """Word index and pattern index of every occurrence that lies within one row."""
        last = self.length - 1
        rows = np.flatnonzero(words.counts >= self.length)
        ends = words.bounds[rows + 1]
        pieces = -(-(words.counts[rows] - last) // STRETCH)
        at = words.bounds[:-1][np.repeat(rows, pieces)] + last
        at += ta.concatenated_ranges(np.zeros(len(rows), dtype=np.int64), pieces) * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(ends, pieces))
        found = []
        while len(at):
            slots = self._slots(hashes[at - self.block + 1], hashes[at])
            skip = self.shifts[slots]
            hit = skip == 0
            if hit.any():
                found.append(self._confirm(hashes, at[hit], slots[hit]))
            at = at + np.maximum(skip, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return tuple(np.concatenate(part) for part in zip(*found))

    def _confirm(self, hashes: np.ndarray, ends: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.bucket_starts[slots + 1] - self.bucket_starts[slots]
        pattern = ta.concatenated_ranges(self.bucket_starts[slots].astype(np.int64), sizes)
        start = np.repeat(ends, sizes) - self.length + 1
        for offset in range(self.length - 1, -1, -1):
            same = hashes[start + offset] == self.patterns[pattern, offset]
            start, pattern = start[same], pattern[same]
        return start, pattern


def compile_patterns(items: pa.Table) -> list[PatternSet]:
    """The distinct windows of all items, one set per window length.

    An item with fewer than ten words forms one shorter window; an item without words forms none.
    """
    found: dict[bytes, set[str]] = {}
    names = items.column("item_id").to_pylist()
    for block in ta.text_blocks(items.column("text")):
        words = ta.find_words(block, ALPHANUMERIC)
        hashes = ta.word_hashes(block, words, fold_case=True)
        for row in range(len(block)):
            first, end = words.bounds[row], words.bounds[row + 1]
            length = min(WINDOW, end - first)
            for start in range(first, end - length + 1) if length else ():
                found.setdefault(hashes[start : start + length].tobytes(), set()).add(names[block.first_row + row])
    sets = []
    for size in sorted({len(key) for key in found}):
        keys = [key for key in found if len(key) == size]
        matrix = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(len(keys), -1)
        sets.append(PatternSet(matrix, [sorted(found[key]) for key in keys]))
    return sets


def _add_hits(batch: pa.RecordBatch, sets: list[PatternSet]) -> pa.RecordBatch:
    n_words, hits, items = [], [], []
    earlier_hits = batch.column("hits").to_pylist()
    earlier_items = batch.column("items").to_pylist()
    for block in ta.text_blocks(batch.column("text"), ta.SMALL_BLOCK):
        words = ta.find_words(block, ALPHANUMERIC)
        hashes = ta.word_hashes(block, words, fold_case=True)
        n_words.append(words.counts)
        spans: dict[int, list[tuple[int, int]]] = {}
        names: dict[int, set[str]] = {}
        for patterns in sets:
            starts, which = patterns.search(hashes, words)
            for row, start, pattern in zip(words.rows[starts].tolist(), starts.tolist(), which.tolist()):
                begin = start - int(words.bounds[row])
                spans.setdefault(row, []).append((begin, begin + patterns.length))
                names.setdefault(row, set()).update(patterns.items[pattern])
        for row in range(len(block)):
            old = block.first_row + row
            if row not in spans:
                hits.append(earlier_hits[old])
                items.append(earlier_items[old])
                continue
            pairs = list(zip(earlier_hits[old][::2], earlier_hits[old][1::2]))
            hits.append(_merge(spans[row] + pairs))
            items.append(sorted(names[row].union(earlier_items[old])))
    counts = np.concatenate(n_words) if n_words else np.zeros(0)
    changed = {
        "n_words": pa.array(counts, pa.int64()),
        "hits": pa.array(hits, pa.list_(pa.int32())),
        "items": pa.array(items, pa.list_(pa.string())),
    }
    names_ = batch.schema.names
    return pa.RecordBatch.from_arrays([changed.get(n, batch.column(n)) for n in names_], names=names_)


def _merge(spans: list[tuple[int, int]]) -> list[int]:
    merged: list[int] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return merged


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds to ``docs`` what it shares with the benchmark items.

    New columns: ``n_words``, ``hits`` (flat list of word positions: begin, end,
    begin, end, ...) and ``items`` (ids of the items found, sorted). Words are
    runs of letters, digits and non-ASCII characters, with A-Z read as a-z.

    The item texts travel to the tasks, at most 32 MB in one pass; a larger
    benchmark is split and searched for pass by pass. NULL texts have no words
    and NULL item ids count as empty ones. Repeated rows are searched each on
    their own. Columns of ``docs`` named like a new column are replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / PASS_BYTES))
    none = {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    found = docs.withColumns(none)
    for number in range(passes):
        share = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        texts = share.toArrow()

        def search(batches: Iterator[pa.RecordBatch], texts: pa.Table = texts) -> Iterator[pa.RecordBatch]:
            sets = compile_patterns(texts)
            for batch in batches:
                yield _add_hits(batch, sets)

        found = found.mapInArrow(search, found.schema)
    return found


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in those of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    places = F.sequence(F.lit(0), F.size("hits") - 1)
    signed = F.transform(places, lambda i: F.element_at("hits", i + 1) * F.when(i % 2 == 0, -1).otherwise(1))
    n_hit = F.when(F.size("hits") > 0, F.aggregate(signed, F.lit(0).cast("int"), lambda a, b: a + b)).otherwise(0)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
