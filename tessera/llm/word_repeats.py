"""Removes word passages that occur more than once in a corpus, found through difference-cover anchors.

A passage is a repeat when 35 words or more of it occur elsewhere. Hashing
every window of every text would be costly, so anchors of 15 words are hashed
only at word positions whose remainder modulo 21 is in a difference cover: five
remainders whose differences reach every number modulo 21. Wherever two equal
windows lie in their texts, some position inside both is then an anchor of both.
Only around anchors that repeat are full windows built and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm import repeated_keys as rk
from tessera.llm import text_arrays as ta
from tessera.sources.landing import read_table

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"


def _cover_anchors(buckets: int):
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in ta.text_blocks(batch.column(2)):
                words = ta.find_words(block)
                starts = words.window_starts(ANCHOR)
                place = starts - words.bounds[words.rows[starts]]
                chosen = in_cover[place % PERIOD]
                starts, place = starts[chosen], place[chosen]
                hashes = ta.window_hashes(ta.word_hashes(block, words), starts, ANCHOR)
                yield rk.pack(keys[block.first_row :], hashes, words.rows[starts], place, buckets)

    return anchors


def _windows_around_anchors(buckets: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.filter(batch.column("marked_key").is_valid())
            if marked.num_rows == 0:
                continue
            keys = marked.column("row_key").to_numpy()
            places = marked.column("places")
            for block in ta.text_blocks(marked.column("text")):
                words = ta.find_words(block)
                chosen = np.zeros(len(words.starts) + 1, dtype=bool)
                for row in range(len(block)):
                    first, end = words.bounds[row], words.bounds[row + 1]
                    anchors = rk.unpack_places(places[block.first_row + row].as_py())
                    begin = np.maximum(anchors - PERIOD + 1, 0)
                    near = ta.covered(end - first, begin, anchors + 1 - begin)
                    chosen[first:end] = near
                    chosen[max(first, end - WINDOW + 1) : end] = False
                starts = np.flatnonzero(chosen)
                hashes = ta.window_hashes(ta.word_hashes(block, words), starts, WINDOW)
                rows = words.rows[starts]
                yield rk.pack(keys[block.first_row :], hashes, rows, starts - words.bounds[rows], buckets)

    return windows


def _cut_words(keep_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, kept_texts = [], [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = (text.as_py() or "").encode().split()
                starts = rk.unpack_places(places.as_py())
                gone = ta.covered(len(words), starts, WINDOW)
                kept = b" ".join(compress(words, (~gone).tolist()) if len(starts) else words)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept.decode() if keep_text else None)
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            columns = [batch.column("doc_id"), *columns, pa.array(kept_texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return cut


def remove_repeated_passages(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Cuts every word covered by a 35-word window that also starts somewhere else in ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``,
    the remaining words joined by single spaces (NULL with ``keep_text=False``).
    All occurrences go, in the same text or in others; windows are judged on
    the input. Words are runs of anything but ASCII white space.

    NULL and empty texts have no words. Repeated rows are copies of each other,
    so both lose their words if there are at least 35. Extra columns are ignored.
    """
    keyed = rk.with_row_keys(docs)
    buckets = rk.bucket_count(docs)
    anchors = rk.repeated_places(keyed.mapInArrow(_cover_anchors(buckets), rk.PACKED), buckets)
    # Both joins shuffle the texts by the same key, so Spark moves them once and reuses the result.
    near = keyed.join(anchors.hint("merge"), keyed.row_key == anchors.marked_key, "left")
    windows = rk.repeated_places(near.mapInArrow(_windows_around_anchors(buckets), rk.PACKED), buckets)
    marked = keyed.join(windows.hint("merge"), keyed.row_key == windows.marked_key, "left")
    return marked.mapInArrow(_cut_words(keep_text), RESULT)


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of what remains."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"), keep_text=False)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")
