"""Toxicity scores by weak supervision.

Voters are word lists and word-stem patterns, each voting on whether a text
holds one of its terms. Their terms come from labelled texts. How the voters
agree over the whole corpus, without labels, tells a generative label model how
accurate each one is and which ones repeat each other. Its posterior
probabilities then label the training texts of a linear classifier, which
scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.decontaminate import ALPHANUMERIC
from tessera.sources.landing import read_table

# At most about this many labelled texts are used to find terms and to fit the classifier.
TRAINING_TEXTS = 20_000
LEXICON_VOTERS = 8
PATTERN_VOTERS = 4
VOTERS = LEXICON_VOTERS + PATTERN_VOTERS
STEM_BYTES = 6
STEM_MARK = np.uint64(0x5DEECE66D)
LABEL_ACCURACY = 0.99
THRESHOLD = 0.7


def _features(block: ta.TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, and of the stem of every long word (lowest bit set), A-Z read as a-z."""
    words = ta.find_words(block, ALPHANUMERIC)
    hasher = ta.SequenceHasher(ta.BYTE_KEYS[ta.LOWER[block.data]])
    whole = hasher.slices(words.starts, words.ends) & ~np.uint64(1)
    long = words.ends - words.starts > STEM_BYTES
    stems = hasher.slices(words.starts[long], words.starts[long] + STEM_BYTES)
    stems = ta.mix(stems ^ STEM_MARK) | np.uint64(1)
    return np.concatenate([words.rows, words.rows[long]]), np.concatenate([whole, stems])


def _known(rows: np.ndarray, hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term number) pairs of the features that are among the sorted ``terms``."""
    if not len(terms) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    found = terms[place] == hashes
    pairs = np.unique(rows[found] * len(terms) + place[found])
    return pairs // len(terms), pairs % len(terms)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for block in ta.text_blocks(batch.column("text")):
            rows, hashes = _features(block)
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            bounds = np.searchsorted(rows, np.arange(len(block) + 1))
            packed += [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        columns = [batch.column("toxic"), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["toxic", "features"])


@dataclass
class TrainingSet:
    """Distinct features of labelled texts: ``features[bounds[i]:bounds[i + 1]]`` belong to text ``i``."""

    toxic: np.ndarray
    features: np.ndarray
    rows: np.ndarray

    @classmethod
    def collect(cls, docs: DataFrame, labels: DataFrame) -> TrainingSet:
        share = min(1.0, TRAINING_TEXTS / max(labels.count(), 1))
        drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        texts = docs.select("doc_id", "text").join(drawn.select("doc_id", "toxic"), "doc_id").select("toxic", "text")
        table = texts.mapInArrow(_feature_rows, "toxic int, features binary").toArrow().combine_chunks()
        packed = table.column("features").to_pylist()
        sizes = np.array([len(p) // 8 for p in packed], dtype=np.int64)
        features = np.frombuffer(b"".join(packed), dtype=np.uint64)
        toxic = table.column("toxic").to_numpy().astype(float) if len(packed) else np.zeros(0)
        return cls(toxic, features, np.repeat(np.arange(len(sizes)), sizes))

    def association(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every feature with the sum of ``target`` over its texts and the number of its texts."""
        names, inverse = np.unique(self.features, return_inverse=True)
        return names, np.bincount(inverse, weights=target[self.rows], minlength=len(names)), np.bincount(inverse, minlength=len(names))


def find_terms(training: TrainingSet) -> list[np.ndarray]:
    """The terms of each voter: words for lexicon voters, stems for pattern voters.

    Terms are features that are far more frequent in toxic texts, ranked by how
    much and dealt out in turn, so that every voter gets strong and weak ones.
    """
    names, toxic, texts = training.association(training.toxic)
    total = max(len(training.toxic), 1)
    rate = training.toxic.sum() / total
    excess = (toxic - texts * rate) / np.sqrt(texts * rate * (1 - rate) + 0.25)
    telling = (toxic >= 2) & (toxic >= 0.6 * texts) & (excess > 3)
    voters: list[np.ndarray] = []
    for count, kind in ((LEXICON_VOTERS, 0), (PATTERN_VOTERS, 1)):
        chosen = np.flatnonzero(telling & ((names & np.uint64(1)) == kind))
        chosen = chosen[np.lexsort((names[chosen], -excess[chosen]))]
        voters += [np.sort(names[chosen[start::count]]) for start in range(count)]
    return voters


def _vote(rows: np.ndarray, hashes: np.ndarray, voters: list[np.ndarray], count: int) -> np.ndarray:
    """One bit per voter for every row."""
    votes = np.zeros(count, dtype=np.int64)
    for number, terms in enumerate(voters):
        votes[np.unique(_known(rows, hashes, terms)[0])] |= 1 << number
    return votes


def vote_patterns(docs: DataFrame, voters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every combination of votes in the corpus and its number of texts; at most 2^12 combinations."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                votes, texts = np.unique(_vote(*_features(block), voters, len(block)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(votes), pa.array(texts)], names=["votes", "texts"])

    counted = docs.select("text").mapInArrow(count, "votes bigint, texts bigint").groupBy("votes").agg(F.sum("texts").alias("texts"))
    table = counted.orderBy("votes").toArrow()
    return table.column("votes").to_numpy(), table.column("texts").to_numpy().astype(float)


@dataclass
class LabelModel:
    """What each voter does on toxic and on other texts, and how much its vote weighs."""

    share: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, texts: np.ndarray, share: float, steps: int = 60) -> LabelModel:
        """Expectation maximisation over the vote patterns; ``share`` is the first guess of the toxic share.

        Voters that still agree once the label is accounted for are correlated.
        A vote weighs less by the agreement it has with others, so that a group
        of voters with the same information does not count several times.
        """
        bits = (votes[:, None] >> np.arange(VOTERS)) & 1
        model = cls(share, np.full(VOTERS, 0.4), np.full(VOTERS, 0.01), np.ones(VOTERS))
        for _ in range(steps):
            toxic = model.posterior(votes) * texts
            clean = texts - toxic
            model.share = float(np.clip(toxic.sum() / max(texts.sum(), 1), 1e-4, 0.5))
            model.on_toxic = np.clip((toxic @ bits + 0.5) / (toxic.sum() + 1), 0.02, 0.98)
            model.on_clean = np.clip((clean @ bits + 0.05) / (clean.sum() + 1), 1e-4, 0.3)
            agreement = np.zeros((VOTERS, VOTERS))
            for part, rate in ((toxic, model.on_toxic), (clean, model.on_clean)):
                gaps = (bits - rate) / np.sqrt(rate * (1 - rate))
                agreement += (gaps * part[:, None]).T @ gaps / max(texts.sum(), 1)
            np.fill_diagonal(agreement, 0)
            model.weight = 1 / (1 + np.clip(agreement, 0, 1).sum(axis=0))
        return model

    def posterior(self, votes: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
        """Chance of being toxic; a known label is one more voter, a good one but not beyond doubt."""
        bits = (votes[:, None] >> np.arange(VOTERS)) & 1
        yes = np.log(self.on_toxic / self.on_clean)
        no = np.log((1 - self.on_toxic) / (1 - self.on_clean))
        odds = np.log(self.share / (1 - self.share)) + np.where(bits, yes, no) @ self.weight
        if labels is not None:
            odds += np.where(labels > 0, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        return 1 / (1 + np.exp(-odds))


@dataclass
class LinearClassifier:
    """Logistic regression over the presence of terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, training: TrainingSet, target: np.ndarray, steps: int = 400, penalty: float = 0.002) -> LinearClassifier:
        names, toxic, texts = training.association(target)
        rate = np.clip(target.mean() if len(target) else 0.1, 1e-3, 0.999)
        excess = (toxic - texts * rate) / np.sqrt(texts * rate * (1 - rate) + 0.25)
        terms = names[np.abs(excess) > 3]
        model = cls(terms, np.zeros(len(terms)), float(np.log(rate / (1 - rate))))
        rows, columns = _known(training.rows, training.features, terms)
        slope = np.zeros(len(terms))
        bias_slope = 0.0
        frequency = np.sqrt(np.bincount(columns, minlength=len(terms)) + 1.0)
        for _ in range(steps):
            error = target - model.score(rows, columns, len(target))
            gradient = np.bincount(columns, weights=error[rows], minlength=len(terms)) - penalty * model.weights
            slope = 0.9 * slope + gradient / frequency
            bias_slope = 0.9 * bias_slope + error.sum() / max(len(target), 1)
            model.weights = np.clip(model.weights + 0.02 * slope, -8, 8)
            model.bias += 0.2 * bias_slope
        return model

    def score(self, rows: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
        odds = self.bias + np.bincount(rows, weights=self.weights[columns], minlength=count)
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for the texts that may be
    learnt from; only whole texts enter a score. At most about 20,000 labelled
    texts are drawn by a hash of their id. Rows with a NULL label are ignored,
    and without any label every text gets the same low score.

    NULL and empty texts get the score of a text without telling words. Repeated
    rows get equal scores. Extra columns are ignored.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    training = TrainingSet.collect(docs, known)
    voters = find_terms(training)
    votes, texts = vote_patterns(docs, voters)
    model = LabelModel.fit(votes, texts, share=float(np.clip(training.toxic.mean() if len(training.toxic) else 0.1, 0.01, 0.5)))
    voted = _vote(training.rows, training.features, voters, len(training.toxic))
    classifier = LinearClassifier.fit(training, model.posterior(voted, training.toxic))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for block in ta.text_blocks(batch.column("text")):
                scores.append(classifier.score(*_known(*_features(block), classifier.terms), len(block)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def held_out() -> Column:
    """True for the third of all ids that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", predicted)
