"""Finds hashed keys that occur more than once in a corpus, without pairing occurrences.

A task packs the hashes of a block of texts into one row per bucket, after
merging keys that repeat inside the block. So a key that a third of all texts
hold reaches its bucket once per block instead of once per text. The number of
buckets grows with the corpus, which keeps each of them at a bounded size.

What a bucket finds is packed again, by parts of the texts, so the number of rows
does not depend on how many buckets the keys of one text were spread over.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
PACKED = "bucket int, row_keys binary, hashes binary, rows binary, places binary, shared binary"
FOUND = "part int, row_keys binary, places binary"
MARKS = "marked_key bigint, places binary"


def row_key() -> Column:
    """A hash of id and text that names a row. Identical rows share a key and all results."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), "doc_id", "text")


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in the column ``row_key`` of ``kept``; with ``once``, one for each key."""
    keyed = docs.withColumn("_kept_key", row_key())
    wanted = kept.select(F.col("row_key").alias("_wanted_key"))
    found = keyed.join(wanted, F.col("_kept_key") == F.col("_wanted_key"), "left_semi")
    return (found.dropDuplicates(["_kept_key"]) if once else found).drop("_kept_key")


def bucket_count(docs: DataFrame) -> int:
    """One bucket for every 8 MB of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return max(1, math.ceil((size or 0) / BUCKET_BYTES))


def _share(hashes: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges of 64-bit values each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def pack(
    row_keys: np.ndarray, hashes: np.ndarray, rows: np.ndarray, places: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Packs the keyed places of one block; ``rows`` index ``row_keys``.

    Of keys that repeat inside the block, the first place stands for all, marked as shared; its
    other places need no search any more and travel in bucket rows without hashes.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, rows, places = hashes[order], rows[order], places[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    shared = np.zeros(len(hashes), dtype=bool)
    shared[:-1] = ~first[1:]
    bucket = _share(hashes, buckets)
    out: dict[str, list] = {name: [] for name in ("bucket", "row_keys", "hashes", "rows", "places", "shared")}

    def add(number: int, chosen: np.ndarray, hashed: bool) -> None:
        used, index = np.unique(rows[chosen], return_inverse=True)
        out["bucket"].append(number)
        out["row_keys"].append(row_keys[used].tobytes())
        out["hashes"].append(hashes[chosen].tobytes() if hashed else b"")
        out["rows"].append(index.astype(np.uint32).tobytes())
        out["places"].append(places[chosen].astype(np.uint32).tobytes())
        out["shared"].append(np.packbits(shared[chosen]).tobytes() if hashed else b"")

    heads = np.flatnonzero(first)
    cuts = np.searchsorted(bucket[heads], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(cuts)):
        add(int(number), heads[cuts[number] : cuts[number + 1]], hashed=True)
    others = np.flatnonzero(~first)
    if len(others):
        add(int(bucket[others[0]]), others, hashed=False)
    types = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def _repeats_of_bucket(table: pa.Table, parts: int) -> pa.Table:
    keys, hashes, places, shared, done_keys, done_places = [], [], [], [], [], []
    for row in table.to_pylist():
        row_keys = np.frombuffer(row["row_keys"], dtype=np.int64)[np.frombuffer(row["rows"], dtype=np.uint32)]
        at = np.frombuffer(row["places"], dtype=np.uint32)
        if row["hashes"]:
            keys.append(row_keys)
            places.append(at)
            hashes.append(np.frombuffer(row["hashes"], dtype=np.uint64))
            shared.append(np.unpackbits(np.frombuffer(row["shared"], dtype=np.uint8), count=len(at)).astype(bool))
        else:
            done_keys.append(row_keys)
            done_places.append(at)
    if hashes:
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        repeated = np.concatenate(shared)[order]
        same = ranked[1:] == ranked[:-1]
        repeated[1:] |= same
        repeated[:-1] |= same
        chosen = order[repeated]
        done_keys.append(np.concatenate(keys)[chosen])
        done_places.append(np.concatenate(places)[chosen])
    return _found_table(np.concatenate(done_keys), np.concatenate(done_places), parts)


def _found_table(row_keys: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the texts, with the key and place of everything found in it."""
    part = _share(row_keys.view(np.uint64), parts)
    order = np.argsort(part, kind="stable")
    row_keys, places = row_keys[order], places[order]
    cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
    used = [n for n in range(parts) if cuts[n] < cuts[n + 1]]
    columns = {"part": pa.array(used, pa.int32())}
    for name, values in (("row_keys", row_keys), ("places", places)):
        columns[name] = pa.array([values[cuts[n] : cuts[n + 1]].tobytes() for n in used], pa.binary())
    return pa.table(columns)


def _marks_of_part(table: pa.Table) -> pa.Table:
    """One row per text with all its places as packed 4-byte integers, each place once."""
    row_keys = np.frombuffer(b"".join(table.column("row_keys").to_pylist()), dtype=np.int64)
    places = np.frombuffer(b"".join(table.column("places").to_pylist()), dtype=np.uint32)
    order = np.lexsort((places, row_keys))
    row_keys, places = row_keys[order], places[order]
    new = np.ones(len(places), dtype=bool)
    new[1:] = (row_keys[1:] != row_keys[:-1]) | (places[1:] != places[:-1])
    row_keys, places = row_keys[new], places[new]
    starts = np.flatnonzero(np.concatenate([[True], row_keys[1:] != row_keys[:-1]])) if len(row_keys) else np.zeros(0, int)
    offsets = (np.append(starts, len(row_keys)) * 4).astype(np.int32)
    data = pa.py_buffer(places.astype(np.uint32).tobytes())
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), data])
    return pa.table({"marked_key": pa.array(row_keys[starts], pa.int64()), "places": packed})


def repeated_places(packed: DataFrame, buckets: int) -> DataFrame:
    """Every place whose key occurs at another place too: one row per text, ``places`` packed in one value.

    ``packed`` holds rows that :func:`pack` made for ``buckets``.
    """

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats_of_bucket(table, buckets)

    found = packed.groupBy("bucket").applyInArrow(repeats, FOUND)
    return found.groupBy("part").applyInArrow(_marks_of_part, MARKS)


def unpack_places(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", dtype=np.uint32).astype(np.int64)
