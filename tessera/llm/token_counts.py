"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A byte-level tokenizer always starts a new piece at a space that a visible
character follows, whatever stands before it. Texts are therefore counted
piece by piece, and each task remembers the counts of pieces it has seen.

A huge text is encoded chunk by chunk with character offsets. Two neighbouring
chunks overlap; they are spliced at a position inside the overlap where both
encodings start a token and the tokenizer is bound to start a piece. If there is
no such position, the overlap is widened until there is one or the text ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.sources.landing import read_table

HUGE_CHARS = 65_536
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
REMEMBERED_PIECES = 1_000_000
TOKEN_LIMIT = 512
PIECE_START = re.compile(r" (?=\S)")
CLOSED_WORD = re.compile(r"[a-zA-Zß-öø-ÿ][.,]\Z")


class TokenCounter:
    """Counts tokens with one tokenizer, as encoding each whole text would give them."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count_all(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        known = self.known
        counts: list[int | None] = []
        split_texts = []
        for text in texts:
            if len(text) > HUGE_CHARS:
                split_texts.append(None)
                continue
            pieces = PIECE_START.split(text)
            pieces[1:] = [" " + piece for piece in pieces[1:]]
            split_texts.append(pieces)
        new = {piece for pieces in split_texts if pieces for piece in pieces if piece not in known}
        # A full stop or comma after a letter is always a token of its own.
        closed = [piece for piece in new if CLOSED_WORD.search(piece)]
        new.difference_update(closed)
        new.update(piece[:-1] for piece in closed if piece[:-1] not in known)
        unseen = list(new)
        for piece, encoding in zip(unseen, self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)):
            known[piece] = len(encoding)
        for piece in closed:
            known[piece] = known[piece[:-1]] + 1
        for text, pieces in zip(texts, split_texts):
            counts.append(self.count_huge(text) if pieces is None else sum(map(known.__getitem__, pieces)))
        return counts

    def count_huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of one long text from overlapping chunks."""
        total, begin = 0, 0
        starts = self._starts(text, 0, chunk + overlap)
        while begin + chunk < len(text):
            border = begin + chunk
            width = overlap
            splice = None
            while splice is None:
                end = min(border + width, len(text))
                if width > overlap:
                    starts = self._starts(text, begin, end)
                following = self._starts(text, border, min(border + max(chunk, width) + overlap, len(text)))
                splice = self._common_start(text, starts, following, border, end)
                if splice is None and end == len(text):
                    return total + len(self._starts(text, begin, len(text)))
                width *= 2
            total += sum(1 for start in starts if start < splice)
            begin = splice
            starts = self._starts(text, begin, min(begin + chunk + overlap, len(text)))
        return total + len(starts)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        encoding = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [begin + start for start, _ in encoding.offsets]

    @staticmethod
    def _common_start(text: str, left: list[int], right: list[int], border: int, end: int) -> int | None:
        """The last splice both encodings agree on; the end of the left chunk itself is not trusted."""
        shared = {s for s in left if border < s} & set(right)
        # Offsets of a piece with a leading space point at the space or just behind it.
        for start in sorted(shared, reverse=True):
            space = start if text[start] == " " else start - 1
            if border < space and text[space] == " " and space + 1 < end and not text[space + 1].isspace():
                return space
        return None


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    No begin, end or padding tokens are added and nothing is truncated. Special
    strings inside a text count as the tokenizer treats them by default. NULL
    and empty texts have no tokens. Repeated rows are counted each on their
    own; extra columns are ignored. The tokenizer must split text like a
    byte-level one: a piece may begin with one space and never ends with one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            counts = []
            for start in range(0, len(texts), 1000):
                counts += counter.count_all([text or "" for text in texts[start : start + 1000]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, flagged when it exceeds a 512-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
