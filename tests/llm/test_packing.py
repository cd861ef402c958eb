"""How the corpus operators pack what travels between tasks, and what their workers keep in memory."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import token_files
from tessera.llm import repeated_keys as rk
from tessera.llm import text_arrays as ta


def made_up_texts(count: int, length: int) -> list[str]:
    """Random words, made up for these tests."""
    numbers = np.random.default_rng(5).integers(0, 60_000, (count, length))
    return [" ".join(f"w{n}" for n in row) for row in numbers.tolist()]


@pytest.mark.parametrize("buckets", [4, 64])
def test_rows_found_in_a_bucket_do_not_grow_with_its_texts(buckets):
    texts = 5000
    keys = ta.mix(np.arange(texts, dtype=np.uint64)).view(np.int64)
    hashes = np.repeat(np.uint64(7), texts)
    packed = rk.pack(keys, hashes, np.arange(texts), np.zeros(texts, np.int64), buckets)
    found = rk._repeats_of_bucket(pa.Table.from_batches([packed]), buckets)
    assert found.num_rows <= buckets
    marks = rk._marks_of_part(found)
    assert sorted(marks.column("marked_key").to_pylist()) == sorted(keys.tolist())


def test_remembered_words_take_little_memory():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*made_up_texts(100, 300), "", " \n", "Don't stop, Élan!"]
    (block,) = ta.text_blocks(pa.array(texts))
    for _ in range(2):
        ids, sizes = encoder.encode_block(block, 2)
        expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
        assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
    kept = sum(values.nbytes for values in (encoder.hashes, encoder.starts, encoder.sizes, encoder.ids))
    assert kept < 40 * len(encoder.hashes)
