"""Periodic runs against a brute-force search, on texts made up for these tests."""

import random

import numpy as np
import pytest

from tessera.llm import periodic_runs as pr
from tessera.llm import text_arrays as ta


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, from all lags over all words."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        place = 0
        while place + lag < len(words):
            start = place
            while place + lag < len(words) and words[place] == words[place + lag]:
                place += 1
            length = place - start + lag
            if place > start and length >= max(12, 2 * lag):
                found.setdefault((start, length), lag)
            place += place == start
    return sorted((start, length, lag) for (start, length), lag in found.items())


def make_words(rng: random.Random) -> list[int]:
    vocabulary = rng.choice([1, 2, 3, 5, 40])
    words = [rng.randrange(vocabulary) for _ in range(rng.randint(0, 260))]
    for _ in range(rng.randint(0, 4)):
        start, lag, length = rng.randint(0, 250), rng.randint(1, 90), rng.randint(1, 220)
        for place in range(start + lag, min(len(words), start + length)):
            words[place] = words[place - lag]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_a_block_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [make_words(rng) for _ in range(8)]
    keys = np.concatenate([ta.mix(np.array(words, dtype=np.uint64) + np.uint64(1 + 100 * n)) for n, words in enumerate(texts)])
    bounds = np.cumsum([0] + [len(words) for words in texts])
    found = [[] for _ in texts]
    for start, end, period in zip(*pr.find_runs(keys, bounds)):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        found[text].append((int(start - bounds[text]), int(end - start), int(period)))
    assert [sorted(runs) for runs in found] == [brute_runs(words) for words in texts]
    assert all(runs == sorted(runs, key=lambda run: (run[0], run[2])) for runs in found)


def test_rare_words_split_until_nothing_is_left():
    words = ["a", "b", "c", "d", "e", "f", "x", "a", "b", "c", "d", "e", "f", "y", "g", "g"]
    keys = ta.mix(np.array([ord(word) for word in words], dtype=np.uint64))
    starts, _ = pr.split_at_rare_words(keys, np.array([0, len(words)]))
    assert len(starts) == 0


def test_unfinished_splitting_changes_no_result(monkeypatch):
    words = make_words(random.Random(3)) + list(range(1000, 1040)) + [7] * 30
    keys = ta.mix(np.array(words, dtype=np.uint64))
    bounds = np.array([0, len(words)])
    full = [part.tolist() for part in pr.find_runs(keys, bounds)]
    monkeypatch.setattr(pr, "VISITS", 0)
    assert [part.tolist() for part in pr.find_runs(keys, bounds)] == full


def test_texts_keep_the_first_period_of_each_run(spark):
    prose = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = {
        1: None,
        2: "",
        3: " \n\t ",
        4: prose,
        5: "well " + "la  li\nlu " * 5 + "end",
        6: "na " * 11,
        7: "na " * 12,
        8: "é\xa0è " * 20_000,
    }
    rows = [(number, text, "clash", 0) for number, text in texts.items()] + [(7, texts[7], "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, n_words int").repartition(2)
    found = sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in pr.collapse_periodic_runs(docs).collect())
    assert found == [
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 13, [], prose),
        (5, 17, [(1, 15, 3)], "well la li lu end"),
        (6, 11, [], "na " * 10 + "na"),
        (7, 12, [(0, 12, 1)], "na"),
        (7, 12, [(0, 12, 1)], "na"),
        (8, 20_000, [(0, 20_000, 1)], "é\xa0è"),
    ]
    assert pr.collapse_periodic_runs(docs.limit(0)).count() == 0
