"""Fingerprints of texts made up for these tests: equality, likeness, and the entropy they rest on."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import rare_features as rf
from tessera.llm import text_arrays as ta

SCHEMA = "doc_id bigint, text string, other string"


def make_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    return " ".join(rng.choice(vocabulary) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "ab", "short text of a few words", "=" * 500, *[make_text(n, 4 + n * n) for n in range(40)]]
    texts += [make_text(30, 904), make_text(99, 30_000)]
    return spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], SCHEMA).repartition(3).cache()


def digests(docs, ranks) -> dict:
    return {row.doc_id: row.mark for row in rf.fingerprint_texts(docs, {"text": "mark"}, ranks).collect()}


def test_window_levels_are_entropies():
    data = np.frombuffer((make_text(1, 60) + "a" * 40 + make_text(2, 9)).encode(), dtype=np.uint8)
    levels = rf.window_levels(data)
    assert len(levels) == len(data) - rf.WINDOW + 1
    for start, level in enumerate(levels):
        shares = np.unique(data[start : start + rf.WINDOW], return_counts=True)[1] / rf.WINDOW
        assert abs(level - 1000 * -(shares * np.log2(shares)).sum() / np.log2(rf.WINDOW)) < 1.01


def test_ranks_order_levels_by_their_number_of_windows(spark, docs):
    ranks = rf.rarity_ranks(docs)
    assert sorted(ranks) == list(range(rf.LEVELS + 1))
    counts = np.zeros(rf.LEVELS + 1, dtype=int)
    for row in docs.collect():
        np.add.at(counts, rf.window_levels(np.frombuffer((row.text or "").encode(), dtype=np.uint8)), 1)
    by_rank = np.argsort(ranks)
    usable = by_rank[by_rank >= rf.POOR]
    assert (by_rank[: len(usable)] == usable).all() and (np.diff(counts[usable]) >= 0).all()
    assert rf.rarity_ranks(docs.limit(0)) == rf.rarity_ranks(spark.createDataFrame([(1, None, None)], SCHEMA))


def test_a_fingerprint_depends_on_its_own_text_only(docs):
    ranks = rf.rarity_ranks(docs)
    together = digests(docs, ranks)
    assert together[0] == together[1] == "" and len(together) == docs.count()
    for row in docs.collect():
        for block in ta.text_blocks(pa.array([row.text], pa.string())):
            assert rf.digest_rows(block, np.array(ranks)) == [together[row.doc_id]]


def test_copies_and_rows_with_other_columns_come_through(spark, docs):
    ranks = rf.rarity_ranks(docs)
    text = make_text(5, 80)
    twice = spark.createDataFrame([(1, text, text), (1, text, None), (None, text, "")], SCHEMA)
    rows = rf.fingerprint_texts(twice, {"text": "a", "other": "b"}, ranks).collect()
    assert len(rows) == 3 and len({row.a for row in rows}) == 1
    assert sorted(row.b == row.a for row in rows) == [False, False, True]
    with pytest.raises(ValueError):
        rf.fingerprint_texts(twice, {"text": "doc_id"}, ranks)


@pytest.mark.parametrize("words", [5, 12, 25, 60, 300, 5000])
def test_edited_texts_stay_alike_and_unrelated_ones_do_not(docs, words):
    ranks = np.array(rf.rarity_ranks(docs))
    text, stranger = make_text(1000 + words, words), make_text(2000 + words, words)
    edited = text[: len(text) * 3 // 4] + stranger[: len(text) // 4]
    (block,) = ta.text_blocks(pa.array([text, edited, stranger]))
    own, near, far = rf.digest_rows(block, ranks)
    assert rf.likeness(own, own) == 1.0
    assert rf.likeness(own, near) == rf.likeness(near, own) > 0.4
    assert rf.likeness(own, far) < 0.2


def test_likeness_of_empty_texts(spark):
    pairs = spark.createDataFrame([("", ""), ("", None), ("", "QQ==")], "a string, b string")
    likeness = pairs.select(rf.fingerprint_likeness("a", "b").alias("l")).collect()
    assert [row.l for row in likeness] == [1.0, 1.0, 0.0]
