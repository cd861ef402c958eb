"""Removes byte strings that occurred earlier in a corpus, found with enhanced suffix arrays.

A repeat is a string of 100 bytes or more that occurs at several places. Every
100-byte window belongs to its minimizer, the substring of 24 bytes with the
least hash in it, so equal windows always belong to equal minimizers. Texts are
cut into segments, runs of windows with one minimizer, and segments meet in
buckets by minimizer. Equal segments are merged first: all but the earliest are
repeats as a whole. Where different segments share a minimizer, a suffix array
over them is scanned with a stack for intervals of common prefixes; those whose
occurrences differ in the byte before them are the maximal repeats, each with
all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import repeated_keys as rk
from tessera.llm import text_arrays as ta
from tessera.sources.landing import read_table
from tessera.sources.tables import Workspace

REPEAT = 100
SEED = 24
SPAN = REPEAT - SEED + 1
LONGEST_SEGMENT = REPEAT + SPAN - 1
ENTRY = np.dtype([("seed", "<u8"), ("content", "<u8"), ("row", "<u4"), ("start", "<u4"), ("length", "u1")])
SPANS = np.dtype([("start", "<u4"), ("end", "<u4")])
OPEN = np.dtype([("start", "<u4"), ("length", "<u4"), ("seed", "<u8")])
DOCS = np.dtype([("doc_id", "<i8"), ("row_key", "<i8")])
NULL_DOC = np.iinfo(np.int64).min


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima within and across fixed stretches."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    stretches = padded.reshape(-1, width)
    forward = np.minimum.accumulate(stretches, axis=1).ravel()
    backward = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:size], forward[width - 1 : width - 1 + size])


def cut_segments(block: ta.TextBlock) -> np.ndarray:
    """The segments of a block as ENTRY records; ``start`` counts from the start of the row."""
    if len(block.data) < REPEAT:
        return np.zeros(0, dtype=ENTRY)
    places = np.arange(len(block.data) - SEED + 1)
    seeds = block.byte_hasher.slices(places, places + SEED)
    # Ordered by hash, then by place: the leftmost of equal seeds wins in every window.
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    chosen = (_sliding_minimum(ranked, SPAN) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(chosen))
    rows = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(chosen)]
    inside = starts + REPEAT <= block.bounds[1:][rows]
    starts, rows, chosen = starts[inside], rows[inside], chosen[inside]
    if not len(starts):
        return np.zeros(0, dtype=ENTRY)
    change = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(rows) != 0)) + 1
    first = np.concatenate([[0], change])
    last = np.append(change, len(starts)) - 1
    entries = np.zeros(len(first), dtype=ENTRY)
    ends = starts[last] + REPEAT
    # Least hashes are all small; mixed again, they spread over the buckets.
    entries["seed"] = ta.mix(seeds[chosen[first]])
    entries["content"] = block.byte_hasher.slices(starts[first], ends)
    entries["row"] = rows[first]
    entries["start"] = starts[first] - block.bounds[rows[first]]
    entries["length"] = ends - starts[first]
    return entries


def _split_first(entries: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal segments, the earliest one, and all others; both sorted by seed and content.

    The same place in another row with this id and text is the same segment, not a later one.
    """
    owners = docs[entries["row"]]
    order = np.lexsort((entries["start"], owners["row_key"], owners["doc_id"], entries["content"], entries["seed"]))
    entries = entries[order]
    first = np.ones(len(entries), dtype=bool)
    first[1:] = (entries["content"][1:] != entries["content"][:-1]) | (entries["seed"][1:] != entries["seed"][:-1])
    keys = owners["row_key"][order]
    earliest = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (keys != keys[earliest]) | (entries["start"] != entries["start"][earliest])
    return entries[first], entries[later]


def _bucket_of(seeds: np.ndarray, buckets: int) -> np.ndarray:
    return ((seeds >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _doc_records(batch: pa.RecordBatch) -> np.ndarray:
    docs = np.zeros(batch.num_rows, dtype=DOCS)
    docs["doc_id"] = batch.column("doc_id").fill_null(int(NULL_DOC)).to_numpy()
    docs["row_key"] = batch.column("row_key").to_numpy()
    return docs


def _segment_entries(buckets: int):
    def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = _doc_records(batch)
            for block in ta.text_blocks(batch.column("text")):
                docs = every[block.first_row : block.first_row + len(block)]
                firsts, others = _split_first(cut_segments(block), docs)
                numbers = _bucket_of(firsts["seed"], buckets)
                cuts = np.searchsorted(numbers, np.arange(buckets + 1))
                out = [(int(n), firsts[cuts[n] : cuts[n + 1]], True) for n in np.flatnonzero(np.diff(cuts))]
                if len(others):
                    out.append((int(_bucket_of(others["seed"][:1], buckets)[0]), others, False))
                rows = {"bucket": [], "docs": [], "entries": [], "searched": []}
                for number, part, searched in out:
                    used, index = np.unique(part["row"], return_inverse=True)
                    part["row"] = index
                    rows["bucket"].append(number)
                    rows["docs"].append(docs[used].tobytes())
                    rows["entries"].append(part.tobytes())
                    rows["searched"].append(searched)
                types = [pa.int32(), pa.binary(), pa.binary(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))

    return entries_of


def _packed(row_keys: np.ndarray, records: np.ndarray) -> pa.Table:
    """One row per text, its records packed in one binary value."""
    order = np.argsort(row_keys, kind="stable")
    row_keys, records = row_keys[order], records[order]
    starts = np.flatnonzero(np.concatenate([[True], row_keys[1:] != row_keys[:-1]])[: len(row_keys)])
    ends = np.append(starts[1:], len(row_keys))
    data = [records[a:b].tobytes() for a, b in zip(starts, ends)]
    return pa.table({"row_key": pa.array(row_keys[starts], pa.int64()), "records": pa.array(data, pa.binary())})


def _compare_segments(table: pa.Table) -> pa.Table:
    """Spans that repeat as a whole, and the segments that still need a byte-wise comparison."""
    docs, searched, spans, owners, offset = [], [], [], [], 0
    for row in table.to_pylist():
        own = np.frombuffer(row["docs"], dtype=DOCS)
        entries = np.frombuffer(row["entries"], dtype=ENTRY).copy()
        if row["searched"]:
            entries["row"] += offset
            offset += len(own)
            docs.append(own)
            searched.append(entries)
        else:
            owners.append(own["row_key"][entries["row"]])
            spans.append(entries)
    unlike = np.zeros(0, dtype=ENTRY)
    if searched:
        every = np.concatenate(docs)
        firsts, others = _split_first(np.concatenate(searched), every)
        same = firsts["seed"][1:] == firsts["seed"][:-1]
        contested = np.zeros(len(firsts), dtype=bool)
        contested[1:] |= same
        contested[:-1] |= same
        unlike = firsts[contested]
        owners.append(every["row_key"][others["row"]])
        spans.append(others)
    done = np.concatenate(spans)
    covered = np.zeros(len(done), dtype=SPANS)
    covered["start"], covered["end"] = done["start"], done["start"] + done["length"]
    open_ = np.zeros(len(unlike), dtype=OPEN)
    for name in OPEN.names:
        open_[name] = unlike[name]
    settled = _packed(np.concatenate(owners), covered)
    settled = settled.append_column("settled", pa.array([True] * settled.num_rows, pa.bool_()))
    keys = every["row_key"][unlike["row"]] if searched else np.zeros(0, dtype=np.int64)
    unsettled = _packed(keys, open_)
    unsettled = unsettled.append_column("settled", pa.array([False] * unsettled.num_rows, pa.bool_()))
    return pa.concat_tables([settled, unsettled])


def _segment_texts(buckets: int):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for doc_id, key, text, parts in zip(*(batch.column(n) for n in ("doc_id", "row_key", "text", "records"))):
                # The join sorts by key, so most rows equal in id and text follow each other.
                if not parts.is_valid or key == last:
                    continue
                last = key
                data = text.as_py().encode()
                wanted = np.frombuffer(b"".join(parts.as_py()), dtype=OPEN)
                numbers = _bucket_of(wanted["seed"], buckets)
                starts = wanted["start"].tolist()
                ends = (wanted["start"] + wanted["length"]).tolist()
                owner = doc_id.as_py() if doc_id.is_valid else int(NULL_DOC)
                size = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers, pa.int32()),
                        pa.array(np.full(size, owner)),
                        pa.array(np.full(size, key.as_py())),
                        pa.array(wanted["start"], pa.int64()),
                        pa.array([data[a:b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["bucket", "doc_id", "row_key", "start", "segment"],
                )

    return texts


def sort_suffixes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``text[start:end]`` and the common prefix of each with the one before it."""
    padded = np.concatenate([text, np.zeros(LONGEST_SEGMENT + 8, dtype=np.uint8)])
    width = -(-LONGEST_SEGMENT // 8) * 8
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = 0
    keys = rows.view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    ranked = rows[order]
    differs = ranked[1:] != ranked[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    sizes = (ends - starts)[order]
    return order, np.concatenate([[0], np.minimum(common, np.minimum(sizes[1:], sizes[:-1]))])


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int = REPEAT) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(first, end, length)`` of a suffix array that are maximal repeats of ``least`` bytes or more.

    ``common`` holds the common prefix of each suffix with its predecessor and
    ``before`` the byte in front of each suffix, or a negative number that is unlike any other byte.
    An interval cannot be extended to the right by its nature; it counts if its bytes in front differ.
    """
    mixed = -1
    stack: list[list[int]] = []
    lengths = common.tolist() + [0]
    fronts = before.tolist()
    for place in range(1, len(lengths)):
        length = lengths[place] if lengths[place] >= least else 0
        front = fronts[place - 1]
        first = place - 1
        while stack and stack[-1][0] > length:
            depth, first, seen = stack.pop()
            seen = seen if seen == front else mixed
            if seen < 0:
                yield first, place, depth
            front = seen
        if stack and stack[-1][0] == length:
            if stack[-1][2] != front:
                stack[-1][2] = mixed
        elif length:
            stack.append([length, first, front])


def _distinct_places(table: pa.Table) -> pa.Table:
    """One row per place; rows equal in id and text all send their segments."""
    keys, starts = table.column("row_key").to_numpy(), table.column("start").to_numpy()
    order = np.lexsort((starts, keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(starts[order]) != 0)
    return table if new.all() else table.take(order[new])


def _repeats_among_segments(table: pa.Table) -> pa.Table:
    table = _distinct_places(table)
    segments = table.column("segment").to_pylist()
    text = np.frombuffer(b"".join(segments), dtype=np.uint8)
    sizes = np.array([len(s) for s in segments], dtype=np.int64)
    bounds = np.cumsum(sizes) - sizes
    windows = sizes - REPEAT + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    starts = ta.concatenated_ranges(bounds, windows)
    # A suffix whose first 100 bytes are unique lies in no interval of that depth.
    prefix = ta.SequenceHasher(ta.BYTE_KEYS[text]).slices(starts, starts + REPEAT)
    _, inverse, count = np.unique(prefix, return_inverse=True, return_counts=True)
    shared = count[inverse] > 1
    # Windows of one prefix are neighbours in the suffix array, so parts of bounded size sort apart.
    chosen = np.flatnonzero(shared)
    chosen = chosen[np.argsort(inverse[chosen], kind="stable")]
    doc_ids, keys = table.column("doc_id").to_numpy(), table.column("row_key").to_numpy()
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[np.lexsort((table.column("start").to_numpy(), keys, doc_ids))] = np.arange(len(sizes))
    found_owner, found_start, found_length = [], [], []
    begin = 0
    groups = inverse[chosen]
    while begin < len(chosen):
        end = min(begin + 50_000, len(chosen))
        end = int(np.searchsorted(groups, groups[end - 1], side="right"))
        part = chosen[begin:end]
        begin = end
        at, own = starts[part], owner[part]
        order, common = sort_suffixes(text, at, bounds[own] + sizes[own])
        at, own = at[order], own[order]
        inner = at > bounds[own]
        before = np.where(inner, text[np.maximum(at - 1, 0)].astype(np.int64), -1)
        for first, last, length in maximal_repeats(common, before):
            members = slice(first, last)
            places = rank[own[members]] * (LONGEST_SEGMENT + 1) + at[members] - bounds[own[members]]
            later = np.ones(last - first, dtype=bool)
            later[places.argmin()] = False
            found_owner.append(own[members][later])
            found_start.append(at[members][later])
            found_length.append(np.full(last - first - 1, length))
    if not found_owner:
        return _packed(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=SPANS))
    own, at, length = (np.concatenate(part) for part in (found_owner, found_start, found_length))
    spans = np.zeros(len(own), dtype=SPANS)
    spans["start"] = at - bounds[own] + table.column("start").to_numpy()[own]
    spans["end"] = spans["start"] + length
    return _packed(keys[own], spans)


def _cut_spans(keep_bytes: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests, kept_bytes = [], [], [], [], []
            for text, parts in zip(batch.column("text"), batch.column("records")):
                data = (text.as_py() or "").encode()
                gone = 0
                count = 0
                kept = data
                if parts.is_valid:
                    spans = np.frombuffer(b"".join(parts.as_py()), dtype=SPANS)
                    mask = ta.covered(len(data), spans["start"].astype(np.int64), spans["end"].astype(np.int64) - spans["start"])
                    gone = int(mask.sum())
                    count = int(mask[0]) + int((mask[1:] & ~mask[:-1]).sum())
                    kept = np.frombuffer(data, dtype=np.uint8)[~mask].tobytes()
                sizes.append(len(data))
                removed.append(gone)
                runs.append(count)
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_bytes.append(kept if keep_bytes else None)
            columns = [pa.array(v, pa.int64()) for v in (sizes, removed, runs)]
            columns += [pa.array(digests, pa.string()), pa.array(kept_bytes, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=RESULT_NAMES)

    return cut


RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
RESULT_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def remove_earlier_bytes(docs: DataFrame, workspace: Workspace, keep_bytes: bool = True) -> DataFrame:
    """Cuts every byte covered by a 100-byte string that also starts earlier in ``docs``.

    Earlier means in a text with a smaller ``doc_id``, or before it in the same
    text. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept``, the remaining bytes (NULL
    with ``keep_bytes=False``). Strings are judged on the input and never cross
    texts.

    NULL and empty texts have no bytes. A NULL ``doc_id`` counts as the
    smallest. Different texts under one ``doc_id`` are taken in a fixed order;
    rows equal in id and text count as one text, and each gets its result.
    Extra columns are ignored.
    """
    spark = docs.sparkSession
    keyed = rk.with_row_keys(docs)
    buckets = rk.bucket_count(docs)
    packed = keyed.mapInArrow(_segment_entries(buckets), "bucket int, docs binary, entries binary, searched boolean")
    compared = packed.groupBy("bucket").applyInArrow(_compare_segments, "row_key bigint, records binary, settled boolean")
    path = workspace.path("repeats", "segments")
    compared.write.parquet(path)
    segments = spark.read.parquet(path)

    def gather(marks: DataFrame) -> DataFrame:
        gathered = marks.groupBy(F.col("row_key").alias("marked_key")).agg(F.collect_list("records").alias("records"))
        return gathered.hint("merge")

    # Both joins shuffle the texts by the same key, so Spark moves them once and reuses the result.
    unlike = gather(segments.filter(~F.col("settled")))
    texts = keyed.join(unlike, keyed.row_key == unlike.marked_key, "left").mapInArrow(
        _segment_texts(buckets), "bucket int, doc_id bigint, row_key bigint, start bigint, segment binary"
    )
    repeats = texts.groupBy("bucket").applyInArrow(_repeats_among_segments, "row_key bigint, records binary")
    every = gather(segments.filter("settled").select("row_key", "records").unionByName(repeats))
    return keyed.join(every, keyed.row_key == every.marked_key, "left").mapInArrow(_cut_spans(keep_bytes), RESULT)


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents")
    return remove_earlier_bytes(docs, Workspace(spark), keep_bytes=False).drop("kept")
