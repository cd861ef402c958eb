"""Token ids of a corpus as flat binary files that a trainer can map into memory.

Documents are range-partitioned and sorted by id. Each partition is one shard:

* ``<shard>.ids``: token ids of its documents back to back, little-endian
  unsigned integers of 2 bytes (4 if the vocabulary needs them)
* ``<shard>.offsets``: where each document starts, plus the end, as 64-bit integers
* ``<shard>.docs``: the document ids as 64-bit integers

The table ``manifest`` has one row per shard with its ``base``: the number of
tokens in all shards before it. Base plus offset is a position in the corpus.

A task that runs twice writes two differently named shards, and the manifest
lists only the one whose task was committed. So lost executors cost a rerun of
their tasks but never leave a wrong corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import text_arrays as ta
from tessera.sources.landing import read_table
from tessera.sources.tables import Workspace

REMEMBERED_WORDS = 1_000_000
ENCODED_TOGETHER = 10_000
BLOCK_BYTES = 1 << 20
END_ID = 2
NULL_DOC = np.iinfo(np.int64).min
READ_DOCS = 1000
MANIFEST = "shard string, part int, n_docs bigint, n_tokens bigint, id_bytes int"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the words it has seen.

    Such a tokenizer never joins text across white space, so the ids of a text are those of its words.
    Words are remembered by their hash in flat arrays of some 20 bytes a word, because a worker
    keeps them for its next tasks.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encodes words that are new; their hashes are sorted."""
        sizes, ids = [], [self.ids]
        for begin in range(0, len(words), ENCODED_TOGETHER):
            encoded = self.tokenizer.encode_batch_fast(words[begin : begin + ENCODED_TOGETHER], add_special_tokens=False)
            found = [encoding.ids for encoding in encoded]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), dtype=self.dtype))
        sizes = np.array(sizes, dtype=np.int32)
        starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, starts)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate(ids)

    def encode_block(self, block: ta.TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, each followed by ``end_id``, and their number for every text."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        words = ta.find_words(block)
        distinct, first, word = np.unique(ta.word_hashes(block, words), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            data = block.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.hashes, distinct)
        starts, sizes = self.starts[known][word], self.sizes[known][word].astype(np.int64)
        ids = self.ids[ta.concatenated_ranges(starts, sizes)]
        ends = np.append(0, np.cumsum(sizes))[words.bounds]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _open_folder(url: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in url and not url.startswith("file:"):
        return pafs.LocalFileSystem(), url
    return pafs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1).replace("file:/", "file:///", 1).replace("file://///", "file:///"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Writes ``docs`` to token files in ``folder`` and returns their manifest.

    Every document ends with ``end_id``; a NULL or empty text is that id alone.
    Rows that repeat a ``doc_id`` are all written, next to each other in order
    of their text. NULL ids come first and are stored as the smallest 64-bit
    integer. An empty table gives an empty manifest. Extra columns are ignored.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        filesystem, root = _open_folder(folder)
        shard = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        filesystem.create_dir(root, recursive=True)
        n_docs = n_tokens = 0
        with (
            filesystem.open_output_stream(f"{root}/{shard}.ids") as ids_file,
            filesystem.open_output_stream(f"{root}/{shard}.offsets") as offsets_file,
            filesystem.open_output_stream(f"{root}/{shard}.docs") as docs_file,
        ):
            for batch in batches:
                doc_ids = batch.column(0).fill_null(int(NULL_DOC)).to_numpy(zero_copy_only=False)
                docs_file.write(doc_ids.astype("<i8").tobytes())
                n_docs += batch.num_rows
                for block in ta.text_blocks(batch.column(1), BLOCK_BYTES):
                    ids, sizes = encoder.encode_block(block, end_id)
                    ids_file.write(ids.tobytes())
                    offsets_file.write((n_tokens + np.cumsum(sizes) - sizes).astype("<i8").tobytes())
                    n_tokens += len(ids)
            offsets_file.write(np.array([n_tokens], dtype="<i8").tobytes())
        if n_docs:
            row = {
                "shard": [shard],
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
                "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
            }
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/shards")
    # One row per shard, so the running sum is a small single task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/shards")
    manifest = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _map_file(filesystem: pafs.FileSystem, path: str) -> pa.NativeFile:
    if isinstance(filesystem, pafs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start``, ``n_tokens`` and its ``ids`` (4-byte little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            width = shard["id_bytes"]
            with (
                _map_file(filesystem, f"{root}/{shard['shard']}.ids") as ids_file,
                _map_file(filesystem, f"{root}/{shard['shard']}.offsets") as offsets_file,
                _map_file(filesystem, f"{root}/{shard['shard']}.docs") as docs_file,
            ):
                for first in range(0, shard["n_docs"], READ_DOCS):
                    count = min(READ_DOCS, shard["n_docs"] - first)
                    offsets = np.frombuffer(offsets_file.read_at(8 * (count + 1), 8 * first), dtype="<i8")
                    doc_ids = np.frombuffer(docs_file.read_at(8 * count, 8 * first), dtype="<i8")
                    size = int(offsets[-1] - offsets[0])
                    ids = np.frombuffer(ids_file.read_at(width * size, width * int(offsets[0])), dtype=f"<u{width}")
                    ids = ids.astype("<u4")
                    cuts = (offsets - offsets[0]).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids, mask=doc_ids == NULL_DOC),
                            pa.array(offsets[:-1] + shard["base"]),
                            pa.array(np.diff(offsets)),
                            pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    spark = manifest.sparkSession
    spread = manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def corpus_token_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes ``docs`` to token files in a new shared folder and describes each document as read back."""
    folder = Workspace(docs.sparkSession).path("tokens", "corpus")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = read_token_files(write_token_files(docs, folder, path), folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the corpus."""
    return corpus_token_files(read_table(spark, data_dir, "documents"))
